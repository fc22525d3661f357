"""Matches that plain equality misses: mistyped logins and streets inside free text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billshift.operators.accounts import exportable, login_of
from billshift.operators.attributes import latest_value


def deletion_keys(text: Column) -> Column:
    """Hashes of a non-empty text and of every form of it that lacks one character.

    Two texts that differ by one inserted, deleted or replaced character have
    such a hash in common.
    """
    lacking = lambda i: F.xxhash64(F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.transform(F.sequence(F.lit(1), F.length(text)), lacking)))


def misspelt_login_matches(users: DataFrame, target_users: DataFrame) -> DataFrame:
    """(id, uid, login, target_login, edits): unmatched subscribers and target users whose logins differ by one typing error at most.

    Logins that have an equal on the other side are settled and left out. The
    others are compared in lower case: ``edits`` is 0 if only case differs, and 1
    if one character was inserted, deleted or replaced. Different logins are
    compared once, however many subscribers share them.
    """
    own = exportable(users).select("id", login_of().alias("login"))
    targets = target_users.select("uid", F.col("id").alias("target_login"))
    left = own.join(targets, own["login"] == targets["target_login"], "left_anti").withColumn("_own", F.lower("login"))
    right = targets.join(own.select("login"), targets["target_login"] == own["login"], "left_anti").withColumn("_other", F.lower("target_login"))

    def index(side: DataFrame, text: str) -> DataFrame:
        return side.filter(F.col(text) != "").select(text).distinct().select(text, F.explode(deletion_keys(F.col(text))).alias("_key"))

    near = index(left, "_own").join(index(right, "_other"), "_key").select("_own", "_other").distinct()
    near = near.withColumn("edits", F.levenshtein("_own", "_other")).filter("edits <= 1")
    return left.join(near, "_own").join(right, "_other").select("id", "uid", "login", "target_login", "edits")


ATTR_REGISTRATION = 17
#: Words that only say what kind of place follows: street, lane, avenue, town, village.
PLACE_MARKERS = ("вул", "вулиця", "пров", "просп", "м", "с")


def place_words(text: str) -> Column:
    """The distinct words (runs of letters and digits) of an address in lower case, without markers."""
    found = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))
    return F.array_except(found, F.array(*map(F.lit, PLACE_MARKERS)))


def registration_street_matches(eav: DataFrame, streets: DataFrame) -> DataFrame:
    """(parent_id, address, street_ids): the streets that fit each registration address best.

    A street fits when all words of its name are in the address; the fitting
    ones with the most words are listed. Every street is filed under its rarest
    word, so an address meets few streets besides those that fit.
    """
    named = streets.select("street", place_words("name_street").alias("_words"))
    filed = named.select("street", "_words", F.explode("_words").alias("_word"))
    rarity = filed.groupBy("_word").agg(F.count(F.lit(1)).alias("_n"))
    rarest = filed.join(rarity, "_word").groupBy("street").agg(F.min(F.struct("_n", "_word")).alias("_rarest"), F.first("_words").alias("_words"))
    index = rarest.select(F.col("_rarest._word").alias("_word"), "street", "_words")

    addresses = latest_value(eav, ATTR_REGISTRATION, "address")
    met = addresses.withColumn("_own", place_words("address")).withColumn("_word", F.explode_outer("_own")).join(index, "_word", "left")
    fits = F.when(F.size(F.array_except("_words", "_own")) == 0, F.struct(F.size("_words").alias("n"), "street"))
    # An address fits no more streets than the dictionary has.
    found = met.groupBy("parent_id").agg(F.first("address").alias("address"), F.collect_set(fits).alias("_fits"))
    best = F.filter("_fits", lambda fit: fit["n"] == F.array_max("_fits")["n"])
    return found.select("parent_id", "address", F.array_sort(F.transform(best, lambda fit: fit["street"])).alias("street_ids"))
