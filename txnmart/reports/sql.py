"""What the reports return with their default arguments, stated in DuckDB SQL. The tests compare the two.

DuckDB divides in floating point, so whatever is rounded is computed in integers here.
"""

from txnmart.quality.sql import (
    ARRIVAL_NO,
    FAIL_PER_MILLE,
    NOW,
    RULE_NAMES,
    clean,
    validated_rows_sql,
    rule_counts_sql,
)

TOTAL_AMOUNT = "sum(amount)::DECIMAL(28, 2) AS total_amount"
FAIL_RATE = """((20000 * count(*) FILTER (status = 'failed') + count(*)) // nullif(2 * count(*), 0) * 0.01)
                ::DECIMAL(5, 2) AS fail_rate_pct"""


def _format_time_sql(column: str, pattern: str = "%Y-%m-%d %H:%M:%S+0000") -> str:
    return f"coalesce(strftime({column} AT TIME ZONE 'UTC', '{pattern}'), '')"


def _round_half_even_sql(numerator: str, denominator: str) -> str:
    n = f"abs({numerator})"
    d = f"nullif(abs({denominator}), 0)"
    return f"(sign({numerator}) * sign({denominator}) * ({n} // {d} + (2 * ({n} % {d}) + {n} // {d} % 2 > {d})::INT))"


def _recent_runs_sql(limit: int) -> str:
    return f"""(
    SELECT *, micros / 1e6 AS duration_seconds, 100e0 * rows_mart / nullif(rows_raw, 0) AS pass_rate_pct
    FROM (SELECT * REPLACE (coalesce(rows_raw, 0) AS rows_raw, coalesce(rows_mart, 0) AS rows_mart),
                 epoch_us(end_time) - epoch_us(start_time) AS micros,
                 row_number() OVER (ORDER BY start_time DESC, run_id)::INT AS age
          FROM etl_run_log)
    WHERE age <= {limit})"""


def _ranking_sql(rows: str, column: str) -> str:
    return f"""
    SELECT {column}, count(*) AS cnt, {FAIL_RATE},
           row_number() OVER (ORDER BY count(*) DESC, {column} NULLS LAST)::INT AS row_no
    FROM {rows} GROUP BY {column}"""


_SECONDS_TEXT = (
    f"({_round_half_even_sql('micros', '100000')} * 0.1)::DECIMAL(38, 1)::VARCHAR"
)
_PASS_RATE_TEXT = f"({_round_half_even_sql('10000 * rows_mart', 'rows_raw')} * 0.01)::DECIMAL(38, 2)::VARCHAR || '%'"

KPI_OVERALL_SQL = f"""
SELECT *, if(total_amount < 0, '-', '') || format('{{:,}}', trunc(abs(coalesce(total_amount, 0)))::HUGEINT)
              || right(coalesce(total_amount, 0)::VARCHAR, 3) AS amount_text,
       coalesce(fail_rate_pct, 0)::VARCHAR || '%' AS fail_rate_text,
       {_format_time_sql("min_txn_time", "%m-%d %H:%M:%S")} AS min_time_text,
       {_format_time_sql("max_txn_time", "%m-%d %H:%M:%S")} AS max_time_text
FROM (SELECT count(*) AS txn_cnt, {TOTAL_AMOUNT}, {FAIL_RATE}, min(txn_time) AS min_txn_time,
             max(txn_time) AS max_txn_time
      FROM fact_transactions)
"""

KPI_BY_SOURCE_SQL = _ranking_sql("fact_transactions", "source_system")
CLEAN_KPI_BY_SOURCE_SQL = _ranking_sql(clean(), "source_system")
KPI_TOP_TYPES_SQL = (
    f"{_ranking_sql('fact_transactions', 'txn_type')} QUALIFY row_no <= 12"
)

KPI_DAILY_TREND_SQL = f"""
SELECT date_trunc('day', txn_time) AS day, count(*) AS txn_cnt, {TOTAL_AMOUNT}, {FAIL_RATE}
FROM fact_transactions WHERE txn_time IS NOT NULL GROUP BY ALL
"""

KPI_DAILY_REFRESH_SQL = f"""
WITH incoming AS {clean()},
merged AS (
    SELECT txn_time, amount, status FROM incoming
    UNION ALL SELECT txn_time, amount, status FROM fact_transactions ANTI JOIN incoming USING (txn_id, source_system)
), changed AS (
    SELECT txn_time FROM incoming
    UNION ALL SELECT txn_time FROM fact_transactions SEMI JOIN incoming USING (txn_id, source_system)
)
SELECT *, (day IN (SELECT date_trunc('day', txn_time) FROM changed)) IS TRUE AS touched
FROM (SELECT date_trunc('day', txn_time) AS day, count(*) AS txn_cnt, {TOTAL_AMOUNT}, {FAIL_RATE}
      FROM merged WHERE txn_time IS NOT NULL GROUP BY ALL)
"""

KPI_BY_RISK_AND_CHANNEL_SQL = f"""
SELECT risk_level, account_type, channel_type, currency_std, count(*) AS txn_cnt,
       count(DISTINCT customer_sk) AS customer_cnt, {TOTAL_AMOUNT}, {FAIL_RATE}
FROM fact_transactions
LEFT JOIN dim_customer USING (customer_sk)
LEFT JOIN (SELECT account_sk, account_type FROM dim_account) USING (account_sk)
LEFT JOIN dim_channel USING (channel_sk)
GROUP BY ALL
"""

TOP_MERCHANTS_BY_CATEGORY_SQL = f"""
SELECT mcc, currency_std,
       row_number() OVER (PARTITION BY mcc, currency_std ORDER BY sum(amount) DESC, merchant_id)::INT AS row_no,
       merchant_id, merchant_name, count(*) AS txn_cnt, {TOTAL_AMOUNT}, {FAIL_RATE}
FROM fact_transactions JOIN (SELECT * EXCLUDE (status) FROM dim_merchant) USING (merchant_sk)
WHERE amount IS NOT NULL
GROUP BY mcc, currency_std, merchant_id, merchant_name QUALIFY row_no <= 10
"""

ACCOUNT_MONTHLY_ACTIVITY_SQL = f"""
SELECT *,
       if(lag(month_start) OVER series + INTERVAL 1 MONTH = month_start, lag(total_amount) OVER series, NULL)
           AS previous_amount,
       (sum(total_amount) OVER series)::DECIMAL(28, 2) AS running_amount
FROM (SELECT account_id, currency_std, date_trunc('month', txn_time)::DATE AS month_start, count(*) AS txn_cnt,
             count(*) FILTER (f.status = 'failed') AS failed_cnt, {TOTAL_AMOUNT}
      FROM fact_transactions f JOIN dim_account USING (account_sk)
      WHERE txn_time IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY account_id, currency_std ORDER BY month_start)
"""

RUN_MONITOR_REPORT_SQL = f"""
SELECT age AS row_no, run_id, pipeline_name, status, rows_raw, rows_stg, rows_quarantine, rows_mart, error_message,
       duration_seconds, pass_rate_pct,
       coalesce({_SECONDS_TEXT}, '') AS duration_text, coalesce({_PASS_RATE_TEXT}, '') AS pass_rate_text,
       {_format_time_sql("start_time")} AS start_text, {_format_time_sql("end_time")} AS end_text,
       {_format_time_sql("watermark_start")} AS watermark_start_text, {_format_time_sql("watermark_end")} AS watermark_end_text
FROM {_recent_runs_sql(30)}
"""

HEADLINE_CARDS_SQL = f"""
SELECT run_id, status, rows_raw, coalesce(r.rows_quarantine, 0) AS rows_quarantine, rows_mart,
       coalesce(r.pass_rate_pct, 0) AS pass_rate_pct, duration_seconds,
       coalesce({_PASS_RATE_TEXT}, '0.00%') AS pass_rate_text, coalesce({_SECONDS_TEXT} || 's', '-') AS duration_text
FROM {_recent_runs_sql(30)} r
ORDER BY if(status = 'success' AND rows_raw > 0, rows_raw, 0) DESC, age LIMIT 1
"""

HEADLINE_RUN_SQL = (
    f"SELECT * EXCLUDE (pass_rate_text, duration_text) FROM ({HEADLINE_CARDS_SQL})"
)

RUN_TREND_SQL = f"""
SELECT row_number() OVER (ORDER BY age DESC)::INT AS row_no, run_id, start_time, rows_raw,
       coalesce(r.rows_quarantine, 0) AS rows_quarantine, rows_mart, coalesce(r.pass_rate_pct, 0) AS pass_rate_pct,
       age <= 10 AS in_last_ten
FROM {_recent_runs_sql(30)} r
"""

WATERMARK_STATE_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY pipeline_name) AS row_no, *,
       {_format_time_sql("last_watermark")} AS watermark_text, {_format_time_sql("updated_at")} AS updated_text
FROM etl_state
"""

SELECTABLE_RUNS_SQL = f"""
WITH runs AS (
    SELECT *, {_format_time_sql("start_time")} || ' | ' || status || ' | rows_raw=' || rows_raw || ' | ' || run_id AS label
    FROM {_recent_runs_sql(200)})
SELECT true AS show_failed, age AS row_no, run_id, label FROM runs
UNION ALL
SELECT false, row_number() OVER (ORDER BY rows_raw DESC, age)::INT, run_id, label
FROM runs WHERE status = 'success' AND rows_raw > 0
"""

RUN_LOG_AUDIT_SQL = """
WITH runs AS (SELECT * FROM etl_run_log WHERE status = 'success')
SELECT run_id, 'counts' AS finding, pipeline_name FROM runs
WHERE coalesce(rows_raw, 0) <> coalesce(rows_stg, 0)
   OR coalesce(rows_raw, 0) <> coalesce(rows_mart, 0) + coalesce(rows_quarantine, 0)
UNION ALL
SELECT run_id, 'future_watermark', pipeline_name FROM runs WHERE watermark_end > end_time
UNION ALL
SELECT run_id, if(watermark_start > previous_end, 'gap', 'overlap'), pipeline_name
FROM (SELECT *, lag(watermark_end) OVER (PARTITION BY pipeline_name ORDER BY start_time, run_id) AS previous_end
      FROM runs WHERE watermark_start IS NOT NULL AND watermark_end IS NOT NULL)
WHERE watermark_start <> previous_end
"""

RUN_HEALTH_SUMMARY_SQL = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY start_time, run_id) AS n FROM etl_run_log
), runs AS (
    SELECT *, n - max(if(status = 'failed', 0, n)) OVER (PARTITION BY pipeline_name ORDER BY n) AS streak FROM numbered
)
SELECT pipeline_name, count(*) AS run_cnt, count(*) FILTER (status = 'failed') AS failed_cnt,
       max(streak) AS longest_failure_streak,
       100e0 * sum(coalesce(rows_mart, 0)) FILTER (status = 'success')
           / nullif(sum(rows_raw) FILTER (status = 'success'), 0) AS pass_rate_pct,
       median(epoch_us(end_time) - epoch_us(start_time)) FILTER (status = 'success') / 1e6 AS median_seconds,
       (epoch_us({NOW}) - epoch_us(max(last_watermark))) / 1e6 AS watermark_lag_seconds
FROM runs LEFT JOIN etl_state USING (pipeline_name) GROUP BY pipeline_name
"""

DQ_REPORT_SQL = f"""
SELECT batch AS run_id, rule_id, rule_name, total_cnt, fail_cnt, ({FAIL_PER_MILLE} * 0.1)::DECIMAL(5, 2) AS fail_pct,
       row_number() OVER (PARTITION BY batch ORDER BY fail_cnt DESC, rule_id)::INT AS row_no
FROM {rule_counts_sql("run_id")}
"""

QUARANTINE_REASONS_SQL = f"""
SELECT run_id, rule_id, rule_name AS fail_reason, count(*) AS cnt,
       row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, rule_id)::INT AS row_no
FROM {validated_rows_sql(batch="run_id")} JOIN {RULE_NAMES} USING (rule_id)
GROUP BY run_id, rule_id, rule_name
"""

QUARANTINE_SAMPLE_SQL = f"""
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY shown)::INT AS row_no, shown.* EXCLUDE (run_id)
FROM (SELECT run_id, rule_id, rule_name AS fail_reason, txn_id, txn_time, amount, currency_std AS currency,
             account_id, customer_id, channel_id, merchant_id, txn_type, status, source_system
      FROM {validated_rows_sql(batch="run_id")} JOIN {RULE_NAMES} USING (rule_id)) shown
QUALIFY row_no <= 50
"""

QUALITY_PAGE_REPORT_SQL = f"""
SELECT batch AS run_no, rule_id, total_cnt, fail_cnt, first_cnt AS quarantine_cnt,
       ({FAIL_PER_MILLE} * 0.1)::DECIMAL(5, 2) AS fail_pct
FROM {rule_counts_sql(ARRIVAL_NO)} QUALIFY rank() OVER (ORDER BY total_cnt DESC, batch DESC) = 1
"""
