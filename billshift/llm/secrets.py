"""Secrets in documents: credential patterns, and unlabelled tokens that look random.

Patterns find assigned passwords, access keys and long hex strings. Other
tokens go through three tests for the encoding they seem to use: how evenly
they use its alphabet, how their vowels and consonants follow each other, and
how often they switch between letters, capitals and digits. Each compares the
probability in ordinary text with that in a random token, and their product
decides. Tokens that no random source would make are ruled out.
A false-discovery bound for each length decides which tokens count.
Everything is a column expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billshift.llm.storage import by_position

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_HINT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Share of falsely reported tokens that is accepted.
FALSE_SHARE = 0.01
#: How often ordinary text and identifiers switch the class of character, at most.
SWITCH_RATE = 0.15
#: Shares of the letters a to z in ordinary text, in percent.
LETTERS = (8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.8, 4.0, 2.4, 6.7, 7.5, 1.9, 0.1, 6.0, 6.3, 9.1, 2.8, 1.0, 2.4, 0.15, 2.0, 0.07)
#: How much likelier a vowel or consonant is in ordinary text after a consonant or vowel than anywhere.
SAME, VOWEL_TWICE, OTHER_KIND = 0.8, 0.45, 1.35
#: Encodings by their characters, the narrowest first, and the size of their alphabets; all other tokens count as base64.
ENCODINGS = (("[0-9]+", 10), ("[0-9a-f]+|[0-9A-F]+", 16), ("[a-z]+|[A-Z]+", 26), ("[a-z2-7]+|[A-Z2-7]+", 32), ("[0-9a-z]+|[0-9A-Z]+", 36), ("[0-9A-Za-z]+", 62))
#: Standard deviations from randomness at which a test rules a token out.
TOO_FAR = 4.0
REPLACEMENT = "[SECRET]"
SPANS = "array<struct<start:bigint,kind:int,end:bigint,found:string>>"


def matches(text: Column, pattern: str, hint: str, kind: int) -> Column:
    """Leftmost non-overlapping matches as structs (start, kind, end, found) in code points."""
    # Each match of this wider pattern is the text up to the next match, and that match.
    wide = F.lit(f"(?s)(.*?)(?:({pattern})|\\z)")
    pairs = F.arrays_zip(F.regexp_extract_all(text, wide, F.lit(1)).alias("gap"), F.regexp_extract_all(text, wide, F.lit(2)).alias("hit"))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["hit"].alias("found"))
        return F.struct(end.alias("at"), F.when(pair["hit"] != "", F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"]).alias("spans"))

    return F.when(text.rlike(hint), F.aggregate(pairs, nothing, add, lambda x: x["spans"])).otherwise(F.array().cast(SPANS))


def base_spans(text: Column) -> Column:
    """Spans of the three patterns, sorted by start and kind."""
    # The value follows the first sign after the keyword; a shorter one still uses up its match.
    value = lambda span: F.regexp_extract(span["found"], r"""^[^:=]*[:=]\x20*["']?(.*)$""", 1)
    assign = F.filter(matches(text, ASSIGN, ASSIGN_HINT, 0), lambda span: F.length(value(span)) >= 6)
    return F.array_sort(F.concat(assign, matches(text, ACCESS, ACCESS, 1), matches(text, HEX, HEX, 2)))


def _kind(code: int) -> int:
    """0 and 1: small consonant and vowel, 2 and 3: capital ones, 4: digit, 5: other sign."""
    sign = chr(code)
    return 4 if sign.isdigit() else 5 if not sign.isalpha() else 2 * sign.isupper() + (sign.lower() in "aeiou")


def _pair(before: int, after: int) -> tuple[float, float]:
    """-log10 of what two neighbouring kinds add to the probability of ordinary text: by their switch, and by their order."""
    if before // 2 != after // 2 or 5 in (before, after) and before != after:
        return -math.log10(SWITCH_RATE), 0.0
    order = 1.0 if before > 3 else OTHER_KIND if before != after else VOWEL_TWICE if before % 2 else SAME
    return -math.log10(1 - SWITCH_RATE), -math.log10(order)


#: -log10 of a character's probability in ordinary text, given its kind, by ASCII code; and the sum of _pair by 6 * kind + next kind.
_RARITY = [-math.log10(LETTERS[ord(chr(c).lower()) - 97] / 100) if chr(c).isalpha() else 1.0 if chr(c).isdigit() else 0.5 for c in range(128)]
_KINDS = [_kind(c) for c in range(128)]
_PAIRS = [sum(_pair(a, b)) for a in range(6) for b in range(6)]


def surprise(token: Column) -> Column:
    """How unlikely ordinary text is to look like ``token``: -log10 of a bound of the probability; 0 if it isn't random."""
    length = F.length(token).cast("double")
    alphabet = F.coalesce(*(F.when(token.rlike(f"^({signs})$"), F.lit(float(size))) for signs, size in ENCODINGS), F.lit(64.0))
    squares = F.aggregate(
        F.array_distinct(F.split(token, "")), F.lit(0.0), lambda total, c: total + F.pow(length - F.length(F.replace(token, c, F.lit(""))), F.lit(2))
    )
    uniformity = (alphabet * squares / length - length - (alphabet - 1)) / F.sqrt(2 * (alphabet - 1))
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double"))
    mean = F.aggregate(codes, F.lit(0.0), lambda total, x: total + x) / length
    centred = F.transform(codes, lambda x: x - mean)
    product = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * F.coalesce(y, F.lit(0.0))), F.lit(0.0), lambda total, x: total + x)
    correlation = product(centred, F.slice(centred, 2, F.greatest(F.size(centred) - 1, F.lit(1)))) / F.greatest(product(centred, centred), F.lit(1e-9)) * F.sqrt(length)
    table = lambda values: F.array(*map(F.lit, values))
    plain = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    rarity = F.aggregate(plain, F.lit(0.0), lambda total, c: total + F.get(table(_RARITY), c))
    kinds = F.transform(plain, lambda c: F.get(table(_KINDS), c))
    pairs = F.zip_with(F.slice(kinds, 1, F.size(kinds) - 1), F.slice(kinds, 2, F.size(kinds) - 1), lambda a, b: F.get(table(_PAIRS), 6 * a + b))
    # Ordinary text fits a random source t times better than its own with a probability of 1 / t at most, for each encoding tried.
    bound = rarity + F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x) - length * F.log10(alphabet) - math.log10(len(ENCODINGS) + 1)
    random = (uniformity < TOO_FAR) & (F.abs(correlation) < TOO_FAR) & token.rlike("[A-Za-z]")
    return F.when(random, F.greatest(bound, F.lit(0.0))).otherwise(0.0)


def _length_class(token: Column) -> Column:
    return F.least(F.floor(F.log2(F.length(token) / 5.0)), F.lit(8)).cast("int")


def cutoffs(documents: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, float]:
    """The surprise from which tokens of each length class count, by the Benjamini-Hochberg rule over all documents.

    Tokens are counted in hundredths of surprise, so the rule needs a few
    thousand counts however many tokens there are.
    """
    found = documents.select(F.explode(matches(F.coalesce("text", F.lit("")), TOKEN, TOKEN, 3)).alias("span")).select(F.col("span.found").alias("token"))
    level = F.least(F.floor(surprise(F.col("token")) * 100), F.lit(3000)).cast("int")
    counts = found.groupBy(_length_class(F.col("token")).alias("class"), level.alias("level")).count().collect()
    out: dict[int, float] = {}
    for kind in {row["class"] for row in counts}:
        own = sorted(((row["level"], row["count"]) for row in counts if row["class"] == kind), reverse=True)
        total, above = sum(n for _, n in own), 0
        for at, n in own:
            above += n
            if 10 ** (-at / 100) <= false_share * above / total:
                out[kind] = at / 100
    return out


def with_secrets(documents: DataFrame, false_share: float = FALSE_SHARE, name: str = "secrets") -> DataFrame:
    """Add column ``name``: all secret spans of the text, structs (start, kind, end, found) sorted by start and kind.

    Positions count code points and the end is exclusive; kind is an index of
    KINDS. Tokens that touch a pattern's span aren't reported again. Null and
    empty texts have no spans. A column of the same name is replaced.
    """
    limits = cutoffs(documents, false_share)
    names = documents.drop(name).columns
    documents = by_position(documents.drop(name), "text")
    text = F.coalesce("text", F.lit(""))
    if not limits:
        return documents.withColumn("_base", base_spans(text)).toDF(*names, name)

    def counts_as_random(span: Column) -> Column:
        token = span["found"]
        passes = F.lit(False)
        for kind, least in limits.items():
            passes = passes | ((_length_class(token) == kind) & (F.floor(surprise(token) * 100) >= round(least * 100)))
        return passes & ~F.exists(F.col("_base"), lambda known: (known["start"] < span["end"]) & (span["start"] < known["end"]))

    out = documents.withColumn("_base", base_spans(text)).withColumn("_random", matches(text, TOKEN, TOKEN, 3))
    return out.withColumn("_secrets", F.array_sort(F.concat("_base", F.filter("_random", counts_as_random)))).drop("_base", "_random").toDF(*names, name)


def spans_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(documents: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``documents`` with every secret replaced by REPLACEMENT, overlapping ones by a single one; n_chars follows the text."""
    found = with_secrets(by_position(documents, "text", "n_chars"), false_share, "_secrets")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def add(so_far: Column, span: Column) -> Column:
        before = F.substr(F.col("text"), (so_far["at"] + 1).cast("int"), (span["start"] - so_far["at"]).cast("int"))
        text = F.when(span["start"] >= so_far["at"], F.concat(so_far["text"], before, F.lit(REPLACEMENT))).otherwise(so_far["text"])
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), text.alias("text"))

    clean = F.aggregate("_secrets", start, add, lambda x: F.concat(x["text"], F.substr(F.col("text"), (x["at"] + 1).cast("int"))))
    out = found.withColumn("text", F.when(F.size("_secrets") > 0, clean).otherwise(F.col("text"))).drop("_secrets").toDF(*documents.columns)
    return out.withColumn("n_chars", F.length("text").cast(dict(documents.dtypes)["n_chars"])) if "n_chars" in documents.columns else out


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document under ``base``: a count for each pattern, a digest of their spans, and all spans."""
    found = with_secrets(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        of(0).alias("n_assign"),
        of(1).alias("n_access"),
        of(2).alias("n_hex"),
        F.sha2(spans_text(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )


def redact_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All of ``docs``, with their secrets replaced."""
    return redact(docs)
