"""Jobs that have reference SQL are compared with DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pytest
from util import rows, same

from billshift.plans import attributes, checks, details, files, ledger, matching, nodeny, payments, subscribers, target_accounts

TABLES = ("users", "dopvalues", "pays", "tariff_log", "plans2", "plans3", "user_grp", "p_street", "landing_lines", "target_users", "target_bills", "mikbill_users")

CASES = {
    "ints_to_ips": (subscribers.ints_to_ips_job, subscribers.INTS_TO_IPS_SQL),
    "decode_service_mask": (subscribers.decode_service_mask_job, subscribers.DECODE_SERVICE_MASK_SQL),
    "epoch_to_dates": (subscribers.epoch_to_dates_job, subscribers.EPOCH_TO_DATES_SQL),
    "clean_comments": (subscribers.clean_comments_job, subscribers.CLEAN_COMMENTS_SQL),
    "select_migration_batch": (subscribers.select_migration_batch_job, subscribers.SELECT_MIGRATION_BATCH_SQL),
    "invalid_logins": (subscribers.invalid_logins_job, subscribers.INVALID_LOGINS_SQL),
    "export_identity": (subscribers.export_identity_job, subscribers.EXPORT_IDENTITY_SQL),
    "account_status": (subscribers.account_status_job, subscribers.ACCOUNT_STATUS_SQL),
    "duplicate_logins": (subscribers.duplicate_logins_job, subscribers.DUPLICATE_LOGINS_SQL),
    "suffix_duplicate_logins": (subscribers.suffix_duplicate_logins_job, subscribers.SUFFIX_DUPLICATE_LOGINS_SQL),
    "limit_accounts": (subscribers.limit_accounts_job, subscribers.LIMIT_ACCOUNTS_SQL),
    "export_summary": (subscribers.export_summary_job, subscribers.EXPORT_SUMMARY_SQL),
    "used_fields": (subscribers.used_fields_job, subscribers.USED_FIELDS_SQL),
    "resolve_logins": (subscribers.resolve_logins_job, subscribers.RESOLVE_LOGINS_SQL),
    "login_match_report": (subscribers.login_match_report_job, subscribers.LOGIN_MATCH_REPORT_SQL),
    "latest_attribute_version": (attributes.latest_attribute_version_job, attributes.LATEST_ATTRIBUTE_VERSION_SQL),
    "pivot_attributes": (attributes.pivot_attributes_job, attributes.PIVOT_ATTRIBUTES_SQL),
    "normalize_macs": (attributes.normalize_macs_job, attributes.NORMALIZE_MACS_SQL),
    "blank_attribute_values": (attributes.blank_attribute_values_job, attributes.BLANK_ATTRIBUTE_VALUES_SQL),
    "resolve_address": (attributes.resolve_address_job, attributes.RESOLVE_ADDRESS_SQL),
    "split_city_street": (attributes.split_city_street_job, attributes.SPLIT_CITY_STREET_SQL),
    "mailbox_names": (attributes.mailbox_names_job, attributes.MAILBOX_NAMES_SQL),
    "contacts_long": (attributes.contacts_long_job, attributes.CONTACTS_LONG_SQL),
    "ledger_balance": (ledger.ledger_balance_job, ledger.LEDGER_BALANCE_SQL),
    "temporary_credit": (ledger.temporary_credit_job, ledger.TEMPORARY_CREDIT_SQL),
    "balance_reconciliation": (ledger.balance_reconciliation_job, ledger.BALANCE_RECONCILIATION_SQL),
    "current_tariff": (ledger.current_tariff_job, ledger.CURRENT_TARIFF_SQL),
    "next_tariff": (ledger.next_tariff_job, ledger.NEXT_TARIFF_SQL),
    "scheduled_tariff_change": (ledger.scheduled_tariff_change_job, ledger.SCHEDULED_TARIFF_CHANGE_SQL),
    "current_tariff_summary": (ledger.current_tariff_summary_job, ledger.CURRENT_TARIFF_SUMMARY_SQL),
    "tariff_map": (ledger.tariff_map_job, ledger.TARIFF_MAP_SQL),
    "remap_tariffs": (ledger.remap_tariffs_job, ledger.REMAP_TARIFFS_SQL),
    "tariff_map_coverage": (ledger.tariff_map_coverage_job, ledger.TARIFF_MAP_COVERAGE_SQL),
    "migrate_payments": (payments.migrate_payments_job, payments.MIGRATE_PAYMENTS_SQL),
    "mikbill_payments": (payments.mikbill_payments_job, payments.MIKBILL_PAYMENTS_SQL),
    "load_new_subscribers": (target_accounts.load_new_subscribers_job, target_accounts.LOAD_NEW_SUBSCRIBERS_SQL),
    "load_subscriber_details": (details.load_subscriber_details_job, details.LOAD_SUBSCRIBER_DETAILS_SQL),
    "loaded_accounts_audit": (target_accounts.loaded_accounts_audit_job, target_accounts.LOADED_ACCOUNTS_AUDIT_SQL),
    "migration_money_check": (payments.migration_money_check_job, payments.MIGRATION_MONEY_CHECK_SQL),
    "opening_payments": (payments.opening_payments_job, payments.OPENING_PAYMENTS_SQL),
    "ip_conflicts": (checks.ip_conflicts_job, checks.IP_CONFLICTS_SQL),
    "deposit_sync_report": (files.deposit_sync_report_job, files.DEPOSIT_SYNC_REPORT_SQL),
    "import_cards": (files.import_cards_job, files.IMPORT_CARDS_SQL),
    "repair_encoding": (files.repair_encoding_job, files.REPAIR_ENCODING_SQL),
    "file_account_records": (files.file_account_records_job, files.FILE_ACCOUNT_RECORDS_SQL),
    "legacy_dates": (files.legacy_dates_job, files.LEGACY_DATES_SQL),
    "export_dates": (files.export_dates_job, files.EXPORT_DATES_SQL),
    "export_values": (files.export_values_job, files.EXPORT_VALUES_SQL),
    "sync_deposits": (files.sync_deposits_job, files.SYNC_DEPOSITS_SQL),
    "stored_deposit_sync": (files.stored_deposit_sync_job, files.STORED_DEPOSIT_SYNC_SQL),
    "ips_to_ints": (files.ips_to_ints_job, files.IPS_TO_INTS_SQL),
    "mikrotik_secrets": (files.mikrotik_secrets_job, files.MIKROTIK_SECRETS_SQL),
    "split_full_address": (attributes.split_full_address_job, attributes.SPLIT_FULL_ADDRESS_SQL),
    "target_users_without_source": (subscribers.target_users_without_source_job, subscribers.TARGET_USERS_WITHOUT_SOURCE_SQL),
    "mac_conflicts": (checks.mac_conflicts_job, checks.MAC_CONFLICTS_SQL),
    "account_quality_report": (checks.account_quality_report_job, checks.ACCOUNT_QUALITY_REPORT_SQL),
    "nodeny_account_records": (nodeny.nodeny_account_records_job, nodeny.NODENY_ACCOUNT_RECORDS_SQL),
    "normalize_speeds": (attributes.normalize_speeds_job, attributes.NORMALIZE_SPEEDS_SQL),
    "orphan_ledger_rows": (ledger.orphan_ledger_rows_job, ledger.ORPHAN_LEDGER_ROWS_SQL),
    "ledger_monthly_totals": (ledger.ledger_monthly_totals_job, ledger.LEDGER_MONTHLY_TOTALS_SQL),
    "payment_tariffs": (ledger.payment_tariffs_job, ledger.PAYMENT_TARIFFS_SQL),
    "revenue_by_tariff": (ledger.revenue_by_tariff_job, ledger.REVENUE_BY_TARIFF_SQL),
    "registration_street_matches": (matching.registration_street_matches_job, matching.REGISTRATION_STREET_MATCHES_SQL),
    "tariff_history_conflicts": (ledger.tariff_history_conflicts_job, ledger.TARIFF_HISTORY_CONFLICTS_SQL),
}


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, base, name):
    job, sql = CASES[name]
    con = duck(base)
    assert same(rows(job(spark, base)), con.execute(sql).fetchall())
