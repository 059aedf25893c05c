"""Catalogue of the library's jobs by name, each a function of (spark, source_dir).

Used by the command line (`python -m vaultline.jobs.run NAME SOURCE_DIR`) and
by the tests. Every job reads the source tables under `source_dir` and uses
its documented default parameters.
"""

from vaultline.jobs import month_end
from vaultline.plans import analytics, asof, audits, deposits, differences, history, incremental, loads, peaks, rates, renewals, report, series, stored_snapshots
from vaultline.streaming import ledger_stream

QUERIES = {
    "deposit_report": report.deposit_report_job,
    "demand_by_currency": report.demand_by_currency_job,
    "term_by_currency": report.term_by_currency_job,
    "deposits_by_business_type": report.deposits_by_business_type_job,
    "individual_deposits": report.individual_deposits_job,
    "deposit_shares": report.deposit_shares_job,
    "latest_per_account_currency": asof.balance_as_of_by_currency_job,
    "latest_per_account": asof.balance_as_of_job,
    "ledger_load": loads.ledger_load_job,
    "ledger_quarantine": loads.ledger_quarantine_job,
    "deposits_load": loads.deposits_load_job,
    "deposit_quarantine": loads.deposit_quarantine_job,
    "customers_load": loads.customers_load_job,
    "ledger_quality_summary": audits.ledger_quality_summary_job,
    "currency_code_audit": audits.currency_code_audit_job,
    "duplicate_postings": audits.duplicate_postings_job,
    "late_posting_summary": audits.late_posting_summary_job,
    "posting_time_ties": audits.posting_time_ties_job,
    "multi_currency_accounts": audits.multi_currency_accounts_job,
    "shared_accounts": audits.shared_accounts_job,
    "referential_integrity_check": audits.referential_integrity_check_job,
    "business_type_membership": audits.business_type_membership_job,
    "business_type_name_overlap": audits.business_type_name_overlap_job,
    "balance_as_of": asof.balance_as_of_job,
    "balance_as_of_by_currency": asof.balance_as_of_by_currency_job,
    "balance_as_known_at": asof.balance_as_known_at_job,
    "live_deposits_as_of": asof.live_deposits_as_of_job,
    "ledger_in_base_currency": asof.ledger_in_base_currency_job,
    "overdrawn_accounts": asof.overdrawn_accounts_job,
    "dormant_accounts": asof.dormant_accounts_job,
    "unowned_positions_as_of": asof.unowned_positions_as_of_job,
    "currency_mix_as_of": asof.currency_mix_as_of_job,
    "customer_positions_as_of": asof.customer_positions_as_of_job,
    "customer_position_changes": asof.customer_position_changes_job,
    "top_depositors": asof.top_depositors_job,
    "deposit_concentration": asof.deposit_concentration_job,
    "segment_totals_as_of": asof.segment_totals_as_of_job,
    "deposits_cube": asof.deposits_cube_job,
    "section_reconciliation": asof.section_reconciliation_job,
    "maturities_by_month": deposits.maturities_by_month_job,
    "new_deposits_by_month": deposits.new_deposits_by_month_job,
    "deposit_term_mix": deposits.deposit_term_mix_job,
    "deposit_rollovers": deposits.deposit_rollovers_job,
    "large_placements": deposits.large_placements_job,
    "deposit_maturity_ladder": deposits.deposit_maturity_ladder_job,
    "deposit_flow_bridge": deposits.deposit_flow_bridge_job,
    "split_placements": deposits.split_placements_job,
    "customer_cohort_retention": deposits.customer_cohort_retention_job,
    "month_end_close": month_end.month_end_close_job,
    "customer_peak_positions": peaks.customer_peak_positions_job,
    "stored_balance_snapshots": stored_snapshots.stored_balance_snapshots_job,
    "balance_history": history.balance_history_job,
    "report_difference_by_cause": differences.report_difference_by_cause_job,
    "renewal_chains": renewals.renewal_chains_job,
    "exchange_rates_load": rates.exchange_rates_load_job,
    "exchange_rate_quarantine": rates.exchange_rate_quarantine_job,
    "historical_rate_report": rates.historical_rate_report_job,
    "fx_effect_on_deposits": rates.fx_effect_on_deposits_job,
    "account_activity_monthly": series.account_activity_monthly_job,
    "month_end_balances": series.month_end_balances_job,
    "daily_balance_snapshots": series.daily_balance_snapshots_job,
    "daily_demand_totals": series.daily_demand_totals_job,
    "demand_totals_rolling": series.demand_totals_rolling_job,
    "demand_restatement": series.demand_restatement_job,
    "demand_net_change_by_month": series.demand_net_change_by_month_job,
    "average_daily_balance": series.average_daily_balance_job,
    "daily_live_deposit_totals": series.daily_live_deposit_totals_job,
    "customer_month_end_positions": series.customer_month_end_positions_job,
    "month_end_report_series": series.month_end_report_series_job,
    "customer_attrition": series.customer_attrition_job,
    "balance_quantiles_approx": analytics.balance_quantiles_approx_job,
    "deposit_amount_percentiles_approx": analytics.deposit_amount_percentiles_approx_job,
    "active_accounts_approx": analytics.active_accounts_approx_job,
    "heavy_hitter_accounts_approx": analytics.heavy_hitter_accounts_approx_job,
    "related_customer_groups": analytics.related_customer_groups_job,
    "group_positions": analytics.group_positions_job,
    "report_at_custom_rates": analytics.report_at_custom_rates_job,
    "rate_sensitivity_grid": analytics.rate_sensitivity_grid_job,
    "balance_jumps": analytics.balance_jumps_job,
    "account_turnover": analytics.account_turnover_job,
    "demand_balance_forecast": analytics.demand_balance_forecast_job,
    "customer_segments": analytics.customer_segments_job,
    "ledger_incremental_merge": incremental.ledger_incremental_merge_job,
    "ledger_stream_dedup": ledger_stream.ledger_stream_dedup_job,
    "daily_postings_stream": ledger_stream.daily_postings_stream_job,
    "latest_balance_stream": ledger_stream.latest_balance_stream_job,
}
