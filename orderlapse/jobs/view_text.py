"""Spark SQL templates for the seven report views.

A view created from a DataFrame keeps its initial file listing and is limited to its session. A
view defined in SQL resolves its tables on every query and can be persisted in a catalog. That is
the only reason for this second implementation: it uses the same settings as
:mod:`orderlapse.reporting`, and the tests verify that both produce the same results.
"""

# Filter order lines only by comparisons on raw columns, so every predicate is pushed down.
_LINES_SQL = """(
    SELECT external_order_id, str_id, unit_price * quantity AS cost,
           to_date(do_cancelled) AS cancelled_date, return_reason
    FROM (
        SELECT *,
               str_id IN ($home_delivery_store, $click_collect_store)
                   AND do_created > $history_start AND do_created $is_before_cutoff AS is_rejected,
               do_cancelled > $history_start AND quantity_ready_to_collect > 0 AS was_put_out,
               nullif(parent_shipment_id, $no_parent) IS NULL
                   AND do_created - $minutes_start < $upfront_limit AS is_upfront,
               trim(modification_description) = $cancelled_remark AS is_outright
        FROM $items
        WHERE do_cancelled $is_before_cutoff
    )
    LATERAL VIEW explode(array(
        CASE WHEN is_rejected THEN if(str_id = $home_delivery_store,
                                      if(is_upfront, $upfront, $hd_store),
                                      if(is_outright, $cc_store, $cc_free)) END,
        CASE WHEN was_put_out AND trim(ship_status) = $cancelled_status THEN $not_collected END
    )) reasons AS return_reason
    WHERE (is_rejected OR was_put_out) AND return_reason IS NOT NULL
)"""

_FISCAL_JOIN_SQL = """LEFT JOIN (
    SELECT *,
           'FY' || substr(string(year), -2) || 'P' || period || 'W' || week AS fy_period_week,
           'P' || period || ' - W' || week AS period_week,
           'P' || period AS period_number,
           date_sub(week_end, 6) || ' -- ' || week_end AS date_range
    FROM (
        SELECT calendar_date, accounting_year, accounting_month_number, accounting_week_number,
               calendar_week_end_date
        FROM $calendar
    ) days(cancelled_date, year, period, week, week_end)
) USING (cancelled_date)"""


def _build_cancellations_sql(prefix: str, predicate: str = "TRUE") -> str:
    return f"""(
    SELECT cancelled_date, count(DISTINCT external_order_id) AS {prefix}_orders,
           sum(cost)::$money AS {prefix}_amount
    FROM {_LINES_SQL} WHERE {predicate} GROUP BY ALL
)"""


def _build_volume_join_sql(milestone: str, timestamp_col: str) -> str:
    return f"""LEFT JOIN (
    SELECT to_date({timestamp_col}) AS cancelled_date,
           count(DISTINCT external_order_id) AS {milestone}_orders
    FROM $headers WHERE {timestamp_col} > $history_start AND {timestamp_col} $is_before_cutoff GROUP BY ALL
) USING (cancelled_date)"""


def _build_trailing_mean_sql(window_size: str) -> str:
    window_spec = "PARTITION BY return_reason ORDER BY cancelled_date"
    over_clause = (
        f"OVER ({window_spec} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    )
    return f"try_divide(double(sum(cost) {over_clause}), count(cost) {over_clause})"


_MAIN_REPORT_SQL = f"""
SELECT year, period, week, fy_period_week, cancelled_date, cost,
       moving_cost, try_divide(cost, moving_cost) - 1 AS var,
       moving_cost_4_weeks, try_divide(cost, moving_cost_4_weeks) - 1 AS var_4_weeks,
       return_reason
FROM (
    SELECT *, {_build_trailing_mean_sql("$long_span")} AS moving_cost,
              {_build_trailing_mean_sql("$short_span")} AS moving_cost_4_weeks
    FROM (
        SELECT cancelled_date, return_reason, sum(cost)::$money AS cost FROM {_LINES_SQL} GROUP BY ALL
    )
)
{_FISCAL_JOIN_SQL}"""

_STORE_REPORT_SQL = f"""
SELECT year, period, week, cancelled_date, store_amount AS store_cancellation_amount,
       store_orders / packed_orders AS store_cancellation_ordershare
FROM {_build_cancellations_sql("store", "return_reason <> $upfront")}
{_build_volume_join_sql("packed", "do_packing")}
{_FISCAL_JOIN_SQL}"""

_UPFRONT_REPORT_SQL = f"""
SELECT year, period, week, cancelled_date, upfront_amount AS upfront_cancellation_amout,
       upfront_orders / created_orders AS upfront_cancellation_ordershare
FROM {_build_cancellations_sql("upfront", "str_id = $home_delivery_store AND return_reason = $upfront")}
{_build_volume_join_sql("created", "do_created")}
{_FISCAL_JOIN_SQL}"""

_AMOUNT_REPORT_SQL = f"""
SELECT year, period, week, cancelled_date, fy_period_week,
       store_amount AS store_cancellation_amount,
       store_orders / packed_orders AS store_cancellation_ordershare,
       upfront_amount AS upfront_cancellation_amout,
       upfront_orders / created_orders AS upfront_cancellation_ordershare,
       store_amount + upfront_amount AS total_store_upfront_cancellation_amount,
       store_orders / packed_orders + upfront_orders / created_orders
           AS total_store_upfront_cancellation_ordershare
FROM (
    SELECT * FROM (
        SELECT cancelled_date, return_reason = $upfront AS is_upfront,
               count(DISTINCT external_order_id) AS orders, sum(cost)::$money AS amount
        FROM {_LINES_SQL} GROUP BY ALL
    )
    PIVOT (max(orders) AS orders, max(amount) AS amount
           FOR is_upfront IN (FALSE AS store, TRUE AS upfront))
    WHERE store_orders > 0 AND upfront_orders > 0
)
{_build_volume_join_sql("packed", "do_packing")}
{_build_volume_join_sql("created", "do_created")}
{_FISCAL_JOIN_SQL}"""

_DATE_DIMENSION_SQL = f"""
SELECT cancelled_date, year, week, period, period_week, fy_period_week, period_number
FROM (SELECT DISTINCT cancelled_date FROM {_LINES_SQL})
{_FISCAL_JOIN_SQL}"""

_DAILY_CANCELLATIONS_SQL = _build_cancellations_sql("cancelled")

_LABELLED_WEEKS_SQL = f"""(
    SELECT year, period, week, date_range, sum(cancelled_orders) AS cancelled_orders,
           sum(packed_orders) AS total_orders, sum(cancelled_amount) AS cancellation_amout,
           fy_period_week, period_week, period_number
    FROM {_DAILY_CANCELLATIONS_SQL}
    {_build_volume_join_sql("packed", "do_packing")}
    {_FISCAL_JOIN_SQL}
    GROUP BY ALL
)"""

_WEEKLY_REPORT_SQL = (
    f"SELECT * EXCEPT (period_week, period_number) FROM {_LABELLED_WEEKS_SQL}"
)

_WEEK_ORDER_BY_SQL = "ORDER BY year NULLS LAST, period, week, date_range"

_SUMMARY_REPORT_SQL = f"""
SELECT * EXCEPT (period_week, period_number),
       lag(cancelled_orders, $year_ago_rows, 0) OVER ({_WEEK_ORDER_BY_SQL}) AS cancelled_orders_ly,
       lag(total_orders, $year_ago_rows, 0) OVER ({_WEEK_ORDER_BY_SQL}) AS total_orders_ly,
       lag(cancellation_amout, $year_ago_rows, 0) OVER ({_WEEK_ORDER_BY_SQL}) AS cancellation_amout_ly,
       period_week, period_number
FROM {_LABELLED_WEEKS_SQL}
{_WEEK_ORDER_BY_SQL}"""

VIEW_TEMPLATES = {
    "cancelled_orders_main": _MAIN_REPORT_SQL,
    "store_cancellation_ordershare": _STORE_REPORT_SQL,
    "upfront_cancellation_ordershare": _UPFRONT_REPORT_SQL,
    "cancelled_amount_ordershare": _AMOUNT_REPORT_SQL,
    "cancelled_orders_dim": _DATE_DIMENSION_SQL,
    "cancelled_orders_week": _WEEKLY_REPORT_SQL,
    "cancelled_orders_summary": _SUMMARY_REPORT_SQL,
}

# Subqueries shared verbatim by multiple views. Later entries may depend on earlier ones.
SHARED_TEMPLATES = (_LINES_SQL, _DAILY_CANCELLATIONS_SQL)
