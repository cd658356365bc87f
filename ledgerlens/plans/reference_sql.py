"""Reference SQL for the jobs, stated plainly over tables registered under their names.

Each constant computes the same result as the job of the same name, row for row, with
the plainest SQL (global windows, exact quantile functions) a single machine can run on
a small table. Tests compare the Spark jobs with these on sample tables. Money is summed
as DECIMAL(18,4) and rounding is half to even on the scaled double, as in the jobs.
"""

from __future__ import annotations

# One row per transaction among ledger rows with a date and a positive amount (first arrival).
_USABLE = """usable AS (
  SELECT * FROM purchase_ledger
  WHERE "date" IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND amount > 0
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
)"""

# One row per transaction among ledger rows with a date and an amount (first arrival).
_LEDGER_ROWS = """lrows AS (
  SELECT * FROM purchase_ledger
  WHERE "date" IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
)"""

# Horizon profile (12 months) over `usable`.
_HORIZON = """hm AS (
  SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue,
         COUNT(*) AS purchase_count, MIN("date") AS first_date, MAX("date") AS last_date
  FROM usable GROUP BY customer_id
), hf AS (
  SELECT *, total_revenue / purchase_count AS avg_check,
         round_even((last_date - first_date) / 30.44e0 * 10, 0) / 10 AS customer_age_months
  FROM hm
), hg AS (
  SELECT *, CASE WHEN customer_age_months > 0 THEN purchase_count / customer_age_months
                 ELSE purchase_count::DOUBLE END AS frequency_per_month
  FROM hf
), hc AS (
  SELECT *, round_even(avg_check * frequency_per_month * 12e0 * 100, 0) / 100 AS clv FROM hg
), hq AS (
  SELECT quantile_cont(clv, 0.4) AS q40, quantile_cont(clv, 0.7) AS q70, quantile_cont(clv, 0.9) AS q90 FROM hc
), horizon AS (
  SELECT customer_id, clv, total_revenue, purchase_count, avg_check,
         CASE WHEN clv >= q90 THEN 'VIP' WHEN clv >= q70 THEN 'High' WHEN clv >= q40 THEN 'Medium' ELSE 'Low' END AS tier,
         customer_age_months, frequency_per_month
  FROM hc, hq
)"""


def _annual_from(rows: str, name: str = "annual", p: str = "a") -> str:
    """Annual profile CTEs over ``rows`` (transaction_id, customer_id, segment, date, amount),
    ending in a CTE called ``name``; helper CTE names start with ``p``."""
    return f"""{p}m AS (
  SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS s, COUNT(*) AS frequency,
         stddev_samp(amount) AS sd,
         arg_min(segment, ("date", transaction_id)) FILTER (WHERE segment IS NOT NULL) AS segment,
         MIN("date") AS first_date, MAX("date") AS last_date
  FROM {rows} GROUP BY customer_id
), {p}a AS (
  SELECT customer_id, round_even(s * 100, 0) / 100 AS total_revenue,
         round_even(s / frequency * 100, 0) / 100 AS avg_check, frequency,
         round_even(sd * 100, 0) / 100 AS std_check, segment, first_date, last_date,
         round_even((last_date - first_date) / 30.44e0 * 10, 0) / 10 AS lifetime_months
  FROM {p}m
), {p}b AS (
  SELECT *, round_even(avg_check * (frequency / greatest(lifetime_months, 0.1e0)) * 12e0 * 100, 0) / 100 AS clv_simple,
         round_even(total_revenue / greatest(lifetime_months, 0.1e0) * 12e0 * 1.1e0 * 100, 0) / 100 AS clv_with_trend
  FROM {p}a
), {p}q AS (
  SELECT quantile_cont(clv_simple, 0.4) AS q40, quantile_cont(clv_simple, 0.7) AS q70,
         quantile_cont(clv_simple, 0.9) AS q90, min(clv_simple) AS lo, max(clv_simple) AS hi FROM {p}b
), {name} AS (
  SELECT customer_id, total_revenue, avg_check, frequency, std_check, segment, first_date, last_date,
         lifetime_months, clv_simple, clv_with_trend,
         CASE WHEN hi = lo THEN 50.0e0 ELSE round_even((clv_simple - lo) / (hi - lo) * 100e0 * 100, 0) / 100 END AS clv_normalized,
         CASE WHEN clv_simple >= q90 THEN 'VIP' WHEN clv_simple >= q70 THEN 'High'
              WHEN clv_simple >= q40 THEN 'Medium' ELSE 'Low' END AS clv_category
  FROM {p}b, {p}q
)"""


_ANNUAL = _annual_from("lrows")
_WITH_HORIZON = f"WITH {_USABLE}, {_HORIZON}"
_WITH_ANNUAL = f"WITH {_LEDGER_ROWS}, {_ANNUAL}"

# Uploads: each raw row with its parsed time, amount, client number and drop reason.
_TAGGED = r"""tagged AS (
  SELECT upload_id, client_id, "date", amount,
         CASE WHEN regexp_full_match(trim("date"), '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
              THEN try_cast(trim("date") AS TIMESTAMP) END AS ts,
         CASE WHEN regexp_full_match(trim(amount), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN try_cast(trim(amount) AS DECIMAL(18,4)) END AS amt,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(client_id, '([0-9]+)', 1), '') AS BIGINT), 0) AS client_number
  FROM raw_purchases
), tagged_r AS (
  SELECT *, CASE WHEN ts IS NULL THEN 'bad_date' WHEN amt IS NULL OR amt <= 0 THEN 'bad_amount' END AS reason
  FROM tagged
)"""

_SUMMARY = """counts AS (
  SELECT upload_id, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE reason = 'bad_date') AS bad_date,
         COUNT(*) FILTER (WHERE reason = 'bad_amount') AS bad_amount
  FROM tagged_r GROUP BY upload_id
), custs AS (
  SELECT upload_id, COUNT(DISTINCT client_number) AS customers FROM tagged_r WHERE reason IS NULL GROUP BY upload_id
), summ0 AS (
  SELECT r.upload_id, r.file_name, COALESCE(r.horizon_months, 12)::INT AS effective_horizon, r.horizon_months,
         COALESCE(c.rows_read, 0) AS rows_read, COALESCE(c.bad_date, 0) AS bad_date,
         COALESCE(c.bad_amount, 0) AS bad_amount, COALESCE(u.customers, 0) AS customers
  FROM upload_requests r LEFT JOIN counts c USING (upload_id) LEFT JOIN custs u USING (upload_id)
), summ AS (
  SELECT *, rows_read - bad_date - bad_amount AS rows_kept,
         CASE WHEN horizon_months IS NOT NULL AND (horizon_months < 1 OR horizon_months > 60) THEN 'InvalidHorizon'
              WHEN NOT ends_with(file_name, '.csv') THEN 'UnsupportedFormat'
              WHEN rows_read = 0 THEN 'EmptyFile'
              WHEN rows_read - bad_date - bad_amount = 0 THEN 'NoValidRows' END AS reason
  FROM summ0
)"""

_SCORES = """p AS (
  SELECT t.upload_id, s.effective_horizon AS horizon_months, t.client_number, t.ts, t.amt
  FROM tagged_r t JOIN summ s USING (upload_id) WHERE t.reason IS NULL AND s.reason IS NULL
), sm AS (
  SELECT upload_id, horizon_months, client_number AS client_id, CAST(SUM(amt) AS DOUBLE) AS total_revenue,
         COUNT(*) AS purchase_count, MIN(ts) AS f, MAX(ts) AS l
  FROM p GROUP BY upload_id, horizon_months, client_number
), sf AS (
  SELECT *, total_revenue / purchase_count AS avg_check,
         round_even(floor((epoch_us(l) - epoch_us(f)) / 86400000000) / 30.44e0 * 10, 0) / 10 AS customer_age_months
  FROM sm
), sg AS (
  SELECT *, CASE WHEN customer_age_months > 0 THEN purchase_count / customer_age_months
                 ELSE purchase_count::DOUBLE END AS frequency_per_month
  FROM sf
), sc AS (
  SELECT *, round_even(avg_check * frequency_per_month * horizon_months::DOUBLE * 100, 0) / 100 AS clv FROM sg
), sq AS (
  SELECT upload_id, quantile_cont(clv, 0.4) AS q40, quantile_cont(clv, 0.7) AS q70, quantile_cont(clv, 0.9) AS q90
  FROM sc GROUP BY upload_id
), scores AS (
  SELECT upload_id, horizon_months, client_id, clv, total_revenue, purchase_count, avg_check,
         CASE WHEN clv >= q90 THEN 'VIP' WHEN clv >= q70 THEN 'High' WHEN clv >= q40 THEN 'Medium' ELSE 'Low' END AS segment,
         customer_age_months, frequency_per_month
  FROM sc JOIN sq USING (upload_id)
)"""

_MONTHS_RU = "['Янв', 'Фев', 'Мар', 'Апр', 'Май', 'Июн', 'Июл', 'Авг', 'Сен', 'Окт', 'Ноя', 'Дек']"


def _u(purpose: str, key: str) -> str:
    """Uniform draw in [0, 1) from md5 of 'seed|purpose|key' (seed 42)."""
    return f"(('0x' || substr(md5('42|{purpose}|' || {key}), 1, 8))::UBIGINT::DOUBLE / 4294967296.0)"


HORIZON_CLV_SQL = f"{_WITH_HORIZON} SELECT * FROM horizon"

ANNUAL_CLV_SQL = f"{_WITH_ANNUAL} SELECT * FROM annual"

TIER_THRESHOLDS_SQL = f"""WITH {_USABLE}, {_HORIZON}, {_LEDGER_ROWS}, {_ANNUAL}
SELECT 'horizon' AS profile, COUNT(*) AS n, quantile_cont(clv, 0.4) AS q40, quantile_cont(clv, 0.7) AS q70,
       quantile_cont(clv, 0.9) AS q90 FROM horizon
UNION ALL
SELECT 'annual', COUNT(*), quantile_cont(clv_simple, 0.4), quantile_cont(clv_simple, 0.7),
       quantile_cont(clv_simple, 0.9) FROM annual"""

PROFILE_COMPARISON_SQL = f"""WITH {_USABLE}, {_HORIZON}, {_LEDGER_ROWS}, {_ANNUAL}
SELECT COALESCE(h.customer_id, a.customer_id) AS customer_id, h.clv AS horizon_clv, h.tier AS horizon_tier,
       a.clv_simple AS annual_clv, a.clv_category AS annual_tier,
       CASE WHEN h.tier IS NOT NULL AND a.clv_category IS NOT NULL THEN h.tier <> a.clv_category END AS tier_changed
FROM horizon h FULL OUTER JOIN annual a ON h.customer_id = a.customer_id"""

CLV_HORIZON_SWEEP_SQL = f"""WITH {_USABLE}, {_HORIZON},
hz(h) AS (VALUES (1), (3), (6), (12), (24), (36), (60)),
sw AS (SELECT h AS horizon_months, customer_id,
              round_even(avg_check * frequency_per_month * h::DOUBLE * 100, 0) / 100 AS clv FROM hg, hz),
swq AS (SELECT horizon_months, quantile_cont(clv, 0.4) AS q40, quantile_cont(clv, 0.7) AS q70,
               quantile_cont(clv, 0.9) AS q90 FROM sw GROUP BY horizon_months)
SELECT horizon_months, customer_id, clv,
       CASE WHEN clv >= q90 THEN 'VIP' WHEN clv >= q70 THEN 'High' WHEN clv >= q40 THEN 'Medium' ELSE 'Low' END AS tier
FROM sw JOIN swq USING (horizon_months)"""

TOP_RESULTS_SQL = f"""{_WITH_HORIZON}
SELECT * FROM (SELECT row_number() OVER (ORDER BY clv DESC, customer_id)::INT AS rank, * FROM horizon) WHERE rank <= 100"""

TOP_CLIENTS_SQL = f"""{_WITH_HORIZON}
SELECT rank, customer_id, round_even(clv, 0)::BIGINT AS clv, total_revenue, purchase_count, tier FROM
  (SELECT row_number() OVER (ORDER BY clv DESC, customer_id)::INT AS rank, * FROM horizon) WHERE rank <= 10"""

VALUE_POINTS_SQL = f"{_WITH_HORIZON} SELECT customer_id, purchase_count, clv, tier FROM horizon"

CLV_SUMMARY_SQL = f"""{_WITH_HORIZON}
SELECT COUNT(*) AS total_clients, CAST(SUM(CAST(total_revenue AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue,
       (CAST(SUM(CAST(clv AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv)) AS avg_clv, median(clv) AS median_clv, min(clv) AS min_clv, max(clv) AS max_clv,
       COUNT(*) FILTER (WHERE tier = 'VIP') AS vip_count, COUNT(*) FILTER (WHERE tier = 'High') AS high_count,
       COUNT(*) FILTER (WHERE tier = 'Medium') AS medium_count, COUNT(*) FILTER (WHERE tier = 'Low') AS low_count
FROM horizon"""

SUMMARY_CARD_SQL = f"""{_WITH_HORIZON}, tc AS (SELECT tier, COUNT(*) AS n FROM horizon GROUP BY tier)
SELECT COUNT(*) AS total_clients, round_even((CAST(SUM(CAST(clv AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv)) * 100, 0) / 100 AS avg_clv,
       round_even(median(clv) * 100, 0) / 100 AS median_clv,
       round_even(CAST(SUM(CAST(total_revenue AS DECIMAL(18,4))) AS DOUBLE) * 100, 0) / 100 AS total_revenue,
       COALESCE((SELECT tier FROM tc ORDER BY n DESC, tier LIMIT 1), 'N/A') AS most_common_tier
FROM horizon"""

TIER_DISTRIBUTION_SQL = f"""{_WITH_ANNUAL},
t(tier, position) AS (VALUES ('VIP', 1), ('High', 2), ('Medium', 3), ('Low', 4)),
c AS (SELECT clv_category AS tier, COUNT(*) AS n FROM annual GROUP BY clv_category),
tot AS (SELECT COUNT(*) AS total FROM annual)
SELECT t.tier, t.position, COALESCE(c.n, 0) AS customers, COALESCE(c.n, 0) / tot.total * 100 AS percent
FROM t CROSS JOIN tot LEFT JOIN c ON c.tier = t.tier"""

SEGMENT_DISTRIBUTION_SQL = f"""{_WITH_ANNUAL}
SELECT segment, COUNT(*) AS customers, COUNT(*) / (SELECT COUNT(*) FROM annual) * 100 AS percent,
       row_number() OVER (ORDER BY COUNT(*) DESC, segment)::INT AS rank
FROM annual WHERE segment IS NOT NULL GROUP BY segment"""

SEGMENT_VALUE_SQL = f"""{_WITH_ANNUAL}
SELECT segment, COUNT(*) AS customers, COUNT(*) / (SELECT COUNT(*) FROM annual) * 100 AS percent,
       (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv_simple)) AS avg_clv, row_number() OVER (ORDER BY (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv_simple)) DESC, segment)::INT AS rank
FROM annual WHERE segment IS NOT NULL GROUP BY segment"""

TIER_VALUE_SQL = f"""{_WITH_ANNUAL}
SELECT clv_category AS tier, COUNT(*) AS customers, COUNT(*) / (SELECT COUNT(*) FROM annual) * 100 AS percent,
       (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv_simple)) AS avg_clv
FROM annual GROUP BY clv_category"""

SEGMENT_REVENUE_STATS_SQL = f"""{_WITH_ANNUAL}
SELECT segment, round_even((CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv_simple)) * 100, 0) / 100 AS clv_mean,
       round_even(median(clv_simple) * 100, 0) / 100 AS clv_median, COUNT(*) AS customers,
       round_even(CAST(SUM(CAST(total_revenue AS DECIMAL(18,4))) AS DOUBLE) * 100, 0) / 100 AS revenue
FROM annual WHERE segment IS NOT NULL GROUP BY segment"""

SEGMENT_RANGE_STATS_SQL = f"""{_WITH_ANNUAL}
SELECT segment, round_even((CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv_simple)), 0) AS clv_mean, round_even(median(clv_simple), 0) AS clv_median,
       round_even(min(clv_simple), 0) AS clv_min, round_even(max(clv_simple), 0) AS clv_max, COUNT(*) AS customers
FROM annual WHERE segment IS NOT NULL GROUP BY segment"""

SEGMENT_TIER_MATRIX_SQL = f"""{_WITH_ANNUAL}
SELECT segment, clv_category AS tier, COUNT(*) AS customers, (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv_simple)) AS avg_clv,
       CAST(SUM(CAST(total_revenue AS DECIMAL(18,4))) AS DOUBLE) AS revenue
FROM annual GROUP BY segment, clv_category"""

CLV_HISTOGRAM_SQL = f"""{_WITH_ANNUAL},
b AS (SELECT min(clv_simple) AS lo, max(clv_simple) AS hi FROM annual),
bins AS (SELECT range::INT AS bin FROM range(1, 31)),
x AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((clv_simple - lo) / ((hi - lo) / 30e0))::INT + 1, 30) END AS bin
      FROM annual, b),
cnt AS (SELECT bin, COUNT(*) AS n FROM x GROUP BY bin)
SELECT bins.bin, CASE WHEN hi = lo THEN lo ELSE lo + (bins.bin - 1) * ((hi - lo) / 30e0) END AS bin_lo,
       CASE WHEN hi = lo THEN hi ELSE lo + bins.bin * ((hi - lo) / 30e0) END AS bin_hi,
       COALESCE(cnt.n, 0) AS customers
FROM bins CROSS JOIN b LEFT JOIN cnt ON cnt.bin = bins.bin
WHERE b.hi > b.lo OR bins.bin = 1"""

CLV_LEADERBOARD_SQL = f"""{_WITH_ANNUAL}
SELECT * FROM (SELECT row_number() OVER (ORDER BY clv_simple DESC, customer_id)::INT AS rank, customer_id, segment, clv_simple
               FROM annual) WHERE rank <= 10"""

CUMULATIVE_REVENUE_SQL = f"""{_WITH_ANNUAL},
tot AS (SELECT SUM(CAST(total_revenue AS DECIMAL(24,4))) AS t FROM annual),
r AS (SELECT customer_id, row_number() OVER w AS rank, total_revenue,
             SUM(CAST(total_revenue AS DECIMAL(24,4))) OVER w AS cum
      FROM annual WINDOW w AS (ORDER BY total_revenue DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT customer_id, rank, total_revenue, CAST(cum AS DOUBLE) AS cumulative_revenue,
       CASE WHEN t <> 0 THEN CAST(cum AS DOUBLE) / CAST(t AS DOUBLE) * 100 END AS cumulative_percent
FROM r, tot"""

_PARETO = """r AS (SELECT total_revenue, row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS rk FROM annual),
t AS (SELECT COUNT(*) AS customers, floor(COUNT(*) * 0.2e0)::BIGINT AS top_n,
             COALESCE(CAST(SUM(CAST(total_revenue AS DECIMAL(24,4))) AS DOUBLE), 0) AS total_revenue FROM annual),
pareto AS (
  SELECT customers, top_n,
         COALESCE((SELECT CAST(SUM(CAST(total_revenue AS DECIMAL(24,4))) AS DOUBLE) FROM r WHERE rk <= t.top_n), 0)
           AS top_revenue,
         total_revenue
  FROM t
), pareto_share AS (
  SELECT *, CASE WHEN total_revenue <> 0 THEN top_revenue / total_revenue * 100 END AS share_percent FROM pareto
)"""

PARETO_SHARE_SQL = f"{_WITH_ANNUAL}, {_PARETO} SELECT * FROM pareto_share"

CHECK_CONCENTRATION_SQL = f"""{_WITH_ANNUAL}, {_PARETO}
SELECT share_percent,
       CASE WHEN share_percent >= 70 THEN 'strong' WHEN share_percent >= 50 THEN 'moderate' ELSE 'low' END AS grade,
       CASE WHEN share_percent >= 70 THEN 'OK' WHEN share_percent >= 50 THEN 'INFO' ELSE 'WARNING' END AS status
FROM pareto_share"""

_Z = """st AS (SELECT COUNT(*) AS customers, avg(clv_simple) AS m, stddev_pop(clv_simple) AS s FROM annual)"""

CLV_OUTLIERS_SQL = f"""{_WITH_ANNUAL}, {_Z}
SELECT customer_id, segment, clv_simple, clv_category, (clv_simple - m) / s AS z
FROM annual, st WHERE s > 0 AND abs((clv_simple - m) / s) > 3"""

CHECK_OUTLIERS_SQL = f"""{_WITH_ANNUAL}, {_Z}
SELECT customers, (SELECT COUNT(*) FROM annual, st WHERE s > 0 AND abs(clv_simple - m) / s > 3) AS outliers,
       (SELECT COUNT(*) FROM annual, st WHERE s > 0 AND abs(clv_simple - m) / s > 3) / customers * 100 AS percent,
       'INFO' AS status
FROM st"""

_MONTHLY = f"""monthly AS (
  SELECT date_trunc('month', "date")::DATE AS month, CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS revenue
  FROM lrows GROUP BY 1
)"""

MONTHLY_REVENUE_SQL = f"""WITH {_LEDGER_ROWS}, {_MONTHLY}
SELECT month, {_MONTHS_RU}[month(month)] || ' ' || strftime(month, '%Y') AS month_label, revenue FROM monthly"""

MONTHLY_REVENUE_DENSE_SQL = f"""WITH {_LEDGER_ROWS}, {_MONTHLY},
span AS (SELECT min(month) AS lo, max(month) AS hi FROM monthly),
cal AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month FROM span WHERE lo IS NOT NULL)
SELECT last_day(cal.month) AS month_end, COALESCE(monthly.revenue, 0.0) AS revenue
FROM cal LEFT JOIN monthly ON cal.month = monthly.month"""

CUSTOMER_MONTHLY_SPEND_SQL = f"""WITH {_LEDGER_ROWS}
SELECT customer_id, date_trunc('month', "date")::DATE AS month,
       {_MONTHS_RU}[month("date")] || ' ' || strftime("date", '%Y') AS month_label,
       CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS spend, COUNT(*) AS purchases
FROM lrows GROUP BY customer_id, 2, 3"""

MONTHLY_REVENUE_BY_SEGMENT_SQL = f"""WITH {_LEDGER_ROWS}
SELECT date_trunc('month', "date")::DATE AS month, segment,
       CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS revenue, COUNT(*) AS purchases,
       COUNT(DISTINCT customer_id) AS customers
FROM lrows GROUP BY 1, 2"""

DATA_PERIOD_SQL = f"""WITH {_LEDGER_ROWS}
SELECT min("date") AS first_date, max("date") AS last_date,
       COUNT(DISTINCT date_trunc('month', "date")) AS months_with_sales FROM lrows"""

DISCOUNT_RATE_SQL = f"""WITH {_LEDGER_ROWS}
SELECT COUNT(*) AS purchases, COUNT(*) FILTER (WHERE has_discount) AS discounted,
       COUNT(*) FILTER (WHERE has_discount) / COUNT(*) * 100 AS discount_rate_percent FROM lrows"""

DISCOUNT_EFFECT_SQL = f"""WITH {_LEDGER_ROWS}
SELECT segment,
       CAST(SUM(CAST(amount AS DECIMAL(18,4))) FILTER (WHERE has_discount) AS DOUBLE)
         / COUNT(*) FILTER (WHERE has_discount) AS avg_with_discount,
       CASE WHEN COUNT(*) FILTER (WHERE NOT has_discount OR has_discount IS NULL) > 0 THEN
         CAST(SUM(CAST(amount AS DECIMAL(18,4))) FILTER (WHERE NOT has_discount OR has_discount IS NULL) AS DOUBLE)
         / COUNT(*) FILTER (WHERE NOT has_discount OR has_discount IS NULL) END AS avg_without_discount,
       COUNT(*) FILTER (WHERE has_discount) AS discounted,
       COUNT(*) FILTER (WHERE NOT has_discount OR has_discount IS NULL) AS undiscounted
FROM lrows WHERE segment IS NOT NULL GROUP BY segment HAVING COUNT(*) FILTER (WHERE has_discount) > 0"""

CHECK_MISSING_SQL = f"""{_WITH_ANNUAL}
SELECT 'purchase_ledger' AS table_name,
       SUM((transaction_id IS NULL)::INT + (customer_id IS NULL)::INT + (segment IS NULL)::INT + ("date" IS NULL)::INT
           + (amount IS NULL OR isnan(amount))::INT + (has_discount IS NULL)::INT
           + (discount_percent IS NULL OR isnan(discount_percent))::INT + (ingested_at IS NULL)::INT)::BIGINT AS missing,
       'INFO' AS status
FROM purchase_ledger
UNION ALL
SELECT 'annual_clv',
       COALESCE(SUM((customer_id IS NULL)::INT + (total_revenue IS NULL OR isnan(total_revenue))::INT
           + (avg_check IS NULL OR isnan(avg_check))::INT + (frequency IS NULL)::INT
           + (std_check IS NULL OR isnan(std_check))::INT + (segment IS NULL)::INT + (first_date IS NULL)::INT
           + (last_date IS NULL)::INT + (lifetime_months IS NULL OR isnan(lifetime_months))::INT
           + (clv_simple IS NULL OR isnan(clv_simple))::INT + (clv_with_trend IS NULL OR isnan(clv_with_trend))::INT
           + (clv_normalized IS NULL OR isnan(clv_normalized))::INT + (clv_category IS NULL)::INT), 0)::BIGINT,
       'INFO'
FROM annual"""

CHECK_NEGATIVE_AMOUNTS_SQL = """SELECT COUNT(*) AS row_count, COUNT(*) FILTER (WHERE amount < 0) AS negative,
       'INFO' AS status FROM purchase_ledger"""

CHECK_DATES_SQL = f"""WITH {_TAGGED}
SELECT upload_id, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE "date" IS NULL OR trim("date") = '') AS missing,
       COUNT(*) FILTER (WHERE NOT ("date" IS NULL OR trim("date") = '') AND ts IS NULL) AS unparsable,
       CASE WHEN COUNT(*) FILTER (WHERE NOT ("date" IS NULL OR trim("date") = '') AND ts IS NULL) > 0
            THEN 'ERROR' ELSE 'OK' END AS status
FROM tagged GROUP BY upload_id"""

CHECK_CUSTOMER_COUNTS_SQL = f"""{_WITH_ANNUAL}
SELECT l.n AS ledger_customers, a.n AS result_customers, CASE WHEN l.n = a.n THEN 'OK' ELSE 'WARNING' END AS status
FROM (SELECT COUNT(DISTINCT customer_id) AS n FROM purchase_ledger) l, (SELECT COUNT(*) AS n FROM annual) a"""

CHECK_TIER_ORDER_SQL = f"""{_WITH_ANNUAL},
m AS (SELECT (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) FILTER (WHERE clv_category = 'VIP') AS DOUBLE) / COUNT(clv_simple) FILTER (WHERE clv_category = 'VIP')) AS vip_mean,
             (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) FILTER (WHERE clv_category = 'High') AS DOUBLE) / COUNT(clv_simple) FILTER (WHERE clv_category = 'High')) AS high_mean,
             (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) FILTER (WHERE clv_category = 'Medium') AS DOUBLE) / COUNT(clv_simple) FILTER (WHERE clv_category = 'Medium')) AS medium_mean,
             (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) FILTER (WHERE clv_category = 'Low') AS DOUBLE) / COUNT(clv_simple) FILTER (WHERE clv_category = 'Low')) AS low_mean FROM annual)
SELECT *, CASE WHEN COALESCE(vip_mean > high_mean AND high_mean > medium_mean AND medium_mean > low_mean, false)
               THEN 'OK' ELSE 'WARNING' END AS status FROM m"""

CHECK_SEGMENT_ORDER_SQL = f"""{_WITH_ANNUAL},
m AS (SELECT (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) FILTER (WHERE segment = 'premium') AS DOUBLE) / COUNT(clv_simple) FILTER (WHERE segment = 'premium')) AS premium_mean,
             (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) FILTER (WHERE segment = 'regular') AS DOUBLE) / COUNT(clv_simple) FILTER (WHERE segment = 'regular')) AS regular_mean,
             (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) FILTER (WHERE segment = 'occasional') AS DOUBLE) / COUNT(clv_simple) FILTER (WHERE segment = 'occasional')) AS occasional_mean FROM annual)
SELECT *, CASE WHEN COALESCE(premium_mean > regular_mean AND regular_mean > occasional_mean, false)
               THEN 'OK' ELSE 'WARNING' END AS status FROM m"""

CHECK_SEASONALITY_SQL = f"""WITH {_LEDGER_ROWS}, {_MONTHLY},
g AS (SELECT COUNT(*) AS months, avg(revenue) FILTER (WHERE month(month) = 12) AS dec, avg(revenue) AS alls FROM monthly)
SELECT months, CASE WHEN months >= 12 THEN dec END AS december_mean, CASE WHEN months >= 12 THEN alls END AS all_mean,
       CASE WHEN months < 12 THEN 'SKIPPED' WHEN dec IS NULL THEN 'INFO' WHEN dec > alls THEN 'OK' ELSE 'WARNING' END
         AS status
FROM g"""

APPLY_SEASONALITY_SQL = f"""WITH {_LEDGER_ROWS},
f AS (SELECT transaction_id, customer_id, "date", amount,
             CASE WHEN month("date") = 12 THEN 2.5e0 WHEN month("date") = 11 AND day("date") >= 20 THEN 3.0e0
                  WHEN month("date") IN (7, 8) THEN 0.7e0 ELSE 1.0e0 END AS factor FROM lrows)
SELECT *, amount * factor AS scenario_amount FROM f"""

APPLY_PROMOTION_SQL = f"""WITH {_LEDGER_ROWS},
f AS (SELECT transaction_id, amount, {_u('promo', 'transaction_id')} < 0.3e0 AS has_discount,
             {_u('promo_rate', 'transaction_id')} AS u2 FROM lrows),
g AS (SELECT transaction_id, amount, has_discount,
             CASE WHEN has_discount THEN 0.05e0 + u2 * (2 * 0.15e0 - 0.05e0) ELSE 0.0e0 END AS discount_rate FROM f)
SELECT *, round_even(discount_rate * 100e0 * 10, 0) / 10 AS discount_percent,
       amount * (1.0e0 - discount_rate) AS scenario_amount FROM g"""

PERTURB_AMOUNTS_SQL = f"""WITH {_LEDGER_ROWS},
f AS (SELECT transaction_id, amount, 0.9e0 + 0.2e0 * {_u('noise', 'transaction_id')} AS factor FROM lrows)
SELECT *, round_even(amount * factor * 100, 0) / 100 AS scenario_amount FROM f"""

ASSIGN_COHORTS_SQL = f"""WITH s AS (
  SELECT segment, share, CASE segment WHEN 'premium' THEN 1 WHEN 'regular' THEN 2 WHEN 'occasional' THEN 3 END AS r
  FROM segment_settings WHERE segment IN ('premium', 'regular', 'occasional')
), c AS (
  SELECT segment, r, SUM(share) OVER (ORDER BY r, segment ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           / SUM(share) OVER () AS cum FROM s
), u AS (SELECT customer_id, {_u('cohort', 'customer_id')} AS u FROM customer_profiles)
SELECT customer_id, u, (SELECT segment FROM c WHERE c.cum > u.u ORDER BY r, segment LIMIT 1) AS cohort FROM u"""

PROJECT_CHURN_DATES_SQL = f"""WITH p AS (
  SELECT c.customer_id, c.segment, c.first_purchase_date, s.lifetime_months * 30 AS L,
         {_u('churn', 'c.customer_id')} AS u
  FROM customer_profiles c JOIN segment_settings s ON c.segment = s.segment
), d AS (SELECT *, floor(0.7e0 * L) AS lo FROM p)
SELECT customer_id, segment, first_purchase_date, (lo + floor(u * (L - lo + 1)))::INT AS days,
       least(first_purchase_date + (lo + floor(u * (L - lo + 1)))::INT, DATE '2025-06-30') AS projected_churn_date
FROM d"""

CLEAN_PURCHASES_SQL = f"""WITH {_TAGGED}
SELECT upload_id, client_number, ts, amt AS amount FROM tagged_r WHERE reason IS NULL"""

PURCHASE_REJECTS_SQL = f"""WITH {_TAGGED}
SELECT upload_id, client_id, "date", amount, reason FROM tagged_r WHERE reason IS NOT NULL"""

FORMAT_CUSTOMER_IDS_SQL = """WITH c AS (
  SELECT upload_id, client_id, COUNT(*) AS row_count,
         COALESCE(TRY_CAST(NULLIF(regexp_extract(client_id, '([0-9]+)', 1), '') AS BIGINT), 0) AS client_number
  FROM raw_purchases GROUP BY upload_id, client_id
)
SELECT upload_id, client_id, client_number, printf('CUST_%05d', client_number) AS customer_code, row_count FROM c"""

UPLOAD_VALIDATION_SUMMARY_SQL = f"""WITH {_TAGGED}, {_SUMMARY}
SELECT upload_id, file_name, effective_horizon, rows_read, bad_date, bad_amount, rows_kept, customers,
       CASE WHEN reason IS NULL THEN 'OK' ELSE 'REJECTED' END AS status, reason
FROM summ"""

SCORE_UPLOADS_SQL = f"WITH {_TAGGED}, {_SUMMARY}, {_SCORES} SELECT * FROM scores"

UPLOAD_SUMMARIES_SQL = f"""WITH {_TAGGED}, {_SUMMARY}, {_SCORES}
SELECT upload_id, COUNT(*) AS total_clients, CAST(SUM(CAST(total_revenue AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue,
       (CAST(SUM(CAST(clv AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv)) AS avg_clv,
       median(clv) AS median_clv, min(clv) AS min_clv, max(clv) AS max_clv,
       COUNT(*) FILTER (WHERE segment = 'VIP') AS vip_count, COUNT(*) FILTER (WHERE segment = 'High') AS high_count,
       COUNT(*) FILTER (WHERE segment = 'Medium') AS medium_count, COUNT(*) FILTER (WHERE segment = 'Low') AS low_count
FROM scores GROUP BY upload_id"""

NUMBER_TRANSACTIONS_SQL = """WITH d AS (
  SELECT * FROM purchase_ledger WHERE "date" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1
), n AS (
  SELECT transaction_id, customer_id, "date",
         row_number() OVER (PARTITION BY customer_id ORDER BY "date", transaction_id) - 1 AS seq FROM d
)
SELECT *, 'TXN_' || customer_id || '_' || printf('%04d', seq) AS new_transaction_id FROM n"""

CUSTOMER_DIRECTORY_SQL = f"""{_WITH_ANNUAL}
SELECT row_number() OVER (ORDER BY clv_simple DESC, customer_id) AS position,
       replace(customer_id, 'CUST_', '') AS display_id, customer_id FROM annual"""

CUSTOMER_PROFILE_SQL = f"""{_WITH_ANNUAL}
SELECT customer_id, replace(customer_id, 'CUST_', '') AS display_id, segment, total_revenue, avg_check, frequency,
       clv_simple, clv_category
FROM annual WHERE customer_id IN ('CUST_00000', 'CUST_00001', 'CUST_00002')"""

CUSTOMER_HISTORY_SQL = f"""WITH {_LEDGER_ROWS}
SELECT transaction_id, customer_id, strftime("date", '%Y-%m-%d') AS date_text, amount, has_discount, discount_percent
FROM lrows WHERE customer_id IN ('CUST_00000', 'CUST_00001', 'CUST_00002')"""

CUSTOMER_SLICE_SQL = f"{_WITH_ANNUAL} SELECT * FROM annual WHERE segment = 'premium' AND clv_category = 'VIP'"

FREQUENCY_CHECK_POINTS_SQL = f"""{_WITH_ANNUAL}
SELECT customer_id, segment, frequency, avg_check, clv_simple, least(greatest(frequency * 20, 15), 200) AS weight
FROM annual"""

TOP_CUSTOMERS_DISPLAY_SQL = f"""{_WITH_ANNUAL},
top AS (SELECT * FROM annual ORDER BY clv_simple DESC, customer_id LIMIT 10)
SELECT row_number() OVER (ORDER BY clv_simple, customer_id DESC)::INT AS display_order, customer_id,
       'Клиент ' || replace(customer_id, 'CUST_', '') AS display_name,
       CASE segment WHEN 'premium' THEN 'Премиум' WHEN 'regular' THEN 'Постоянный'
                    WHEN 'occasional' THEN 'Эпизодический' ELSE segment END AS segment_label,
       clv_simple, total_revenue
FROM top"""

LOCALIZED_EXPORT_SQL = f"""{_WITH_ANNUAL}
SELECT replace(customer_id, 'CUST_', '') AS customer_id, total_revenue, avg_check, frequency, std_check,
       CASE segment WHEN 'premium' THEN 'Премиум' WHEN 'regular' THEN 'Постоянный'
                    WHEN 'occasional' THEN 'Эпизодический' ELSE segment END AS segment,
       first_date, last_date, lifetime_months, clv_simple, clv_with_trend, clv_normalized,
       CASE clv_category WHEN 'High' THEN 'Высокий' WHEN 'Medium' THEN 'Средний' WHEN 'Low' THEN 'Низкий'
                         ELSE clv_category END AS clv_category
FROM annual"""

_STATS = """stats AS (
  SELECT (SELECT COUNT(*) FROM annual) AS total_customers, (SELECT COUNT(*) FROM lrows) AS total_transactions,
         (SELECT CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) FROM lrows) AS total_revenue,
         (SELECT (CAST(SUM(CAST(clv_simple AS DECIMAL(18,4))) AS DOUBLE) / COUNT(clv_simple)) FROM annual) AS mean, (SELECT median(clv_simple) FROM annual) AS median,
         (SELECT max(clv_simple) FROM annual) AS max, (SELECT min(clv_simple) FROM annual) AS min
)"""


def _money(x: str) -> str:
    return f"format('{{:,}}', round_even({x}, 0)::BIGINT) || ' ₽'"


DASHBOARD_HEADLINE_SQL = f"""{_WITH_ANNUAL}, {_STATS}
SELECT total_customers::VARCHAR AS customers, format('{{:,}}', total_transactions) AS transactions,
       {_money('total_revenue')} AS revenue, {_money('mean')} AS clv_mean, {_money('median')} AS clv_median,
       {_money('max')} AS clv_max, {_money('min')} AS clv_min
FROM stats"""

PROFILE_CONSISTENCY_SQL = f"""{_WITH_ANNUAL}
SELECT COALESCE(a.customer_id, p.customer_id) AS customer_id, a.customer_id IS NOT NULL AS in_ledger,
       p.customer_id IS NOT NULL AS in_profiles, a.segment AS ledger_segment, p.segment AS profile_segment,
       a.segment = p.segment AS segment_match, (a.first_date - p.first_purchase_date)::INT AS first_gap_days
FROM annual a FULL OUTER JOIN customer_profiles p ON a.customer_id = p.customer_id"""

SCENARIO_CLV_IMPACT_SQL = f"""WITH {_LEDGER_ROWS}, {_ANNUAL},
srows AS (
  SELECT transaction_id, customer_id, segment, "date",
         round_even(amount
           * CASE WHEN month("date") = 12 THEN 2.5e0 WHEN month("date") = 11 AND day("date") >= 20 THEN 3.0e0
                  WHEN month("date") IN (7, 8) THEN 0.7e0 ELSE 1.0e0 END
           * (1.0e0 - CASE WHEN {_u('promo', 'transaction_id')} < 0.3e0
                           THEN 0.05e0 + {_u('promo_rate', 'transaction_id')} * (2 * 0.15e0 - 0.05e0) ELSE 0.0e0 END)
           * (0.9e0 + 0.2e0 * {_u('noise', 'transaction_id')}) * 100, 0) / 100 AS amount
  FROM lrows
), {_annual_from('srows', 'scen', 's')}
SELECT a.customer_id, a.clv_simple AS baseline_clv, a.clv_category AS baseline_tier,
       s.clv_simple AS scenario_clv, s.clv_category AS scenario_tier
FROM annual a LEFT JOIN scen s ON a.customer_id = s.customer_id"""

LEDGER_DEDUP_MERGE_SQL = """SELECT transaction_id, customer_id, segment, "date", amount, has_discount, discount_percent,
       ingested_at FROM purchase_ledger
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at) = 1"""

STREAM_CUSTOMER_METRICS_SQL = f"""WITH {_USABLE}
SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS total_revenue, COUNT(*) AS purchase_count,
       CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) / COUNT(*) AS avg_check,
       min("date") AS first_date, max("date") AS last_date
FROM usable GROUP BY customer_id"""

STREAM_MONTHLY_REVENUE_SQL = f"""WITH {_USABLE}
SELECT date_trunc('month', "date")::DATE AS month, CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS revenue,
       COUNT(*) AS purchases, COUNT(DISTINCT customer_id) AS customers
FROM usable GROUP BY 1"""

_QUARTERS = """quarters AS (
  SELECT (last_day(DATE '2022-09-01' + to_months(3 * i::INT)))::DATE AS quarter_end FROM range(12) t(i)
)"""

TIER_MIGRATION_SQL = f"""WITH {_LEDGER_ROWS}, {_QUARTERS}, m AS (
  SELECT quarter_end, customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS s, COUNT(*) AS n,
         greatest(round_even((max("date") - min("date")) / 30.44e0 * 10, 0) / 10, 0.1e0) AS span
  FROM quarters JOIN lrows ON "date" <= quarter_end GROUP BY ALL
), v AS (
  SELECT quarter_end, customer_id, round_even(round_even(s / n * 100, 0) / 100 * (n / span) * 12e0 * 100, 0) / 100 AS clv FROM m
), q AS (
  SELECT quarter_end, quantile_cont(clv, 0.4) AS q40, quantile_cont(clv, 0.7) AS q70, quantile_cont(clv, 0.9) AS q90 FROM v GROUP BY ALL
), t AS (
  SELECT quarter_end, customer_id, clv, CASE WHEN clv >= q90 THEN 'VIP' WHEN clv >= q70 THEN 'High' WHEN clv >= q40 THEN 'Medium' ELSE 'Low' END AS tier
  FROM v JOIN q USING (quarter_end)
)
SELECT t.quarter_end, b.tier AS from_tier, t.tier AS to_tier, COUNT(*) AS customers,
       CAST(SUM(CAST(b.clv AS DECIMAL(28,4))) AS DOUBLE) AS clv_before, CAST(SUM(CAST(t.clv AS DECIMAL(28,4))) AS DOUBLE) AS clv_after
FROM t LEFT JOIN t b ON b.customer_id = t.customer_id AND b.quarter_end = last_day(t.quarter_end - INTERVAL 3 MONTH) GROUP BY ALL"""

COHORT_REVENUE_SQL = f"""WITH {_LEDGER_ROWS}, r AS (
  SELECT customer_id, amount, date_trunc('month', "date")::DATE AS month,
         date_trunc('month', min("date") OVER (PARTITION BY customer_id))::DATE AS cohort FROM lrows
), g AS (
  SELECT cohort, datediff('month', cohort, month)::INT AS month_number, COUNT(DISTINCT customer_id) AS active_customers,
         SUM(CAST(amount AS DECIMAL(18,4))) AS revenue FROM r GROUP BY ALL
), c AS (SELECT cohort, COUNT(DISTINCT customer_id) AS cohort_customers FROM r GROUP BY ALL)
SELECT cohort, month_number, cohort_customers, active_customers, active_customers / cohort_customers * 100 AS retention_percent,
       revenue::DOUBLE AS revenue, (SUM(revenue) OVER w)::DOUBLE AS cumulative_revenue, (SUM(revenue) OVER w)::DOUBLE / cohort_customers AS revenue_per_customer
FROM g JOIN c USING (cohort) WINDOW w AS (PARTITION BY cohort ORDER BY month_number)"""

_CUTOFF = "DATE '2024-06-30'"

CLV_BACKTEST_SQL = f"""WITH {_USABLE.replace("usable AS", "usable_all AS")}, usable AS (SELECT * FROM usable_all WHERE "date" <= {_CUTOFF}), {_HORIZON},
{_LEDGER_ROWS}, past AS (SELECT * FROM lrows WHERE "date" <= {_CUTOFF}), {_annual_from("past")},
later AS (
  SELECT customer_id, CAST(SUM(CAST(amount AS DECIMAL(18,4))) AS DOUBLE) AS actual FROM lrows
  WHERE "date" > {_CUTOFF} AND "date" <= {_CUTOFF} + INTERVAL 1 YEAR GROUP BY ALL
), p AS (
  SELECT 'horizon' AS profile, tier, customer_id, clv AS projected FROM horizon
  UNION ALL SELECT 'annual', clv_category, customer_id, clv_simple FROM annual
), a AS (SELECT p.*, coalesce(actual, 0) AS actual FROM p LEFT JOIN later USING (customer_id))
SELECT profile, tier, COUNT(*) AS customers, avg(projected) AS mean_projected, avg(actual) AS mean_actual,
       avg(abs(projected - actual)) AS mean_absolute_error, CASE WHEN avg(actual) <> 0 THEN (avg(projected) - avg(actual)) / avg(actual) * 100 END AS bias_percent
FROM a GROUP BY ALL"""

STREAM_OVERDUE_CUSTOMERS_SQL = f"""WITH {_USABLE}, days AS (
  SELECT DISTINCT customer_id, "date" AS day FROM usable
), visits AS (
  SELECT d.customer_id, day, lead(day) OVER (PARTITION BY d.customer_id ORDER BY day) AS returned_on,
         3 * 7 * frequency_weeks AS most, (SELECT max("date") FROM usable) AS today
  FROM days d JOIN customer_profiles p ON p.customer_id = d.customer_id AND frequency_weeks > 0 AND isfinite(frequency_weeks)
)
SELECT customer_id, day AS last_purchase, day + floor(most)::INT + 1 AS overdue_since, returned_on
FROM visits WHERE coalesce(returned_on, today) - day > most"""

REVENUE_RESTATEMENTS_SQL = f"""WITH {_LEDGER_ROWS}, k AS (
  SELECT date_trunc('month', "date")::DATE AS month, greatest(date_trunc('month', "date"), date_trunc('month', ingested_at))::DATE AS known,
         CAST(amount AS DECIMAL(18,4)) AS amount FROM lrows
), g AS (SELECT month, known, COUNT(*) AS added_purchases, SUM(amount) AS added FROM k GROUP BY ALL)
SELECT month, last_day(known) AS known_at, added_purchases, added::DOUBLE AS added_revenue, (SUM(added) OVER so_far)::DOUBLE AS revenue,
       CASE WHEN SUM(added) OVER whole <> 0 THEN (SUM(added) OVER so_far)::DOUBLE / (SUM(added) OVER whole)::DOUBLE * 100 END AS complete_percent
FROM g WINDOW so_far AS (PARTITION BY month ORDER BY known), whole AS (PARTITION BY month)"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    names = {k[:-4].lower(): v for k, v in globals().items() if k.endswith("_SQL") and isinstance(v, str)}
    return dict(sorted(names.items()))
