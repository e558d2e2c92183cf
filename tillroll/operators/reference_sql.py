"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Tests run these statements with the input tables registered as views under
their own names and compare the results with the Spark queries.  Money is
handled as integer ten-thousandths (``*_u`` columns) so quartile
interpolation and fence tests are exact in both engines.
"""

from __future__ import annotations

_COMPLETE = " AND ".join(
    f"{c} IS NOT NULL"
    for c in ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
)

_RAW = "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country"

_NORMALIZED_ID = (
    "CASE WHEN regexp_full_match(CustomerID, '[+-]?[0-9]+(\\.0*)?') "
    "THEN CAST(CAST(CustomerID AS DECIMAL(38,0)) AS VARCHAR) ELSE CustomerID END"
)


def _fence(src: str, col: str, dst: str, q: str) -> str:
    return (
        f"{q} AS (SELECT quantile_cont({col}, 0.25) AS a, quantile_cont({col}, 0.75) AS b FROM {src}),\n"
        f"{dst} AS (SELECT {src}.* FROM {src}, {q} "
        f"WHERE {col} >= a - 1.5 * (b - a) AND {col} <= b + 1.5 * (b - a))"
    )


_CATEGORY = (
    "CASE WHEN upper(Description) LIKE '%GIFT%' THEN 'Gifts' "
    "WHEN upper(Description) LIKE '%SET%' OR upper(Description) LIKE '%PACK%' THEN 'Sets' "
    "WHEN upper(Description) LIKE '%BAG%' OR upper(Description) LIKE '%HANDBAG%' THEN 'Bags' "
    "WHEN upper(Description) LIKE '%CHRISTMAS%' OR upper(Description) LIKE '%XMAS%' THEN 'Seasonal' "
    "ELSE 'Others' END"
)

# CTEs from raw lines to the clean lines (``clean``), shared by the statements below.
CLEAN_STEPS = f"""
complete AS (SELECT {_RAW} FROM invoice_lines WHERE {_COMPLETE} AND NOT isnan(UnitPrice)),
dedup AS (SELECT DISTINCT {_RAW} FROM complete),
ids AS (SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
               {_NORMALIZED_ID} AS CustomerID, Country FROM dedup),
kept AS (SELECT *, strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS ts,
                CAST(round(UnitPrice * 10000) AS BIGINT) AS price_u
         FROM ids WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0),
amt AS (SELECT *, Quantity * price_u AS amount_u FROM kept),
{_fence("amt", "Quantity", "p1", "f1")},
{_fence("p1", "price_u", "p2", "f2")},
{_fence("p2", "amount_u", "p3", "f3")},
inv AS (SELECT InvoiceNo, CAST(sum(Quantity) AS BIGINT) AS items,
               CAST(count(DISTINCT StockCode) AS BIGINT) AS uniq FROM p3 GROUP BY InvoiceNo),
clean AS (
  SELECT p3.InvoiceNo, StockCode, Description, Quantity, ts AS InvoiceDate,
         price_u / 10000.0 AS UnitPrice, CustomerID,
         upper(regexp_replace(Country, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')) AS Country,
         CAST(year(ts) AS INT) AS Year, CAST(month(ts) AS INT) AS Month, CAST(day(ts) AS INT) AS Day,
         CAST(hour(ts) AS INT) AS Hour, CAST(isodow(ts) - 1 AS INT) AS DayOfWeek,
         CAST(CASE WHEN isodow(ts) >= 6 THEN 1 ELSE 0 END AS INT) AS Weekend,
         amount_u / 10000.0 AS TotalAmount, amount_u,
         {_CATEGORY} AS ProductCategory,
         inv.items AS ItemsPerTransaction, inv.uniq AS UniqueItemsPerTransaction
  FROM p3 JOIN inv ON p3.InvoiceNo = inv.InvoiceNo
)"""

CLEAN_COLUMNS_SQL = (
    "InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country, "
    "Year, Month, Day, Hour, DayOfWeek, Weekend, TotalAmount, ProductCategory, "
    "ItemsPerTransaction, UniqueItemsPerTransaction"
)

CLEAN_TRANSACTIONS = f"WITH {CLEAN_STEPS} SELECT {CLEAN_COLUMNS_SQL} FROM clean"

DROP_DUPLICATES = f"WITH {CLEAN_STEPS} SELECT {_RAW} FROM dedup"

NORMALIZE_IDS = f"WITH {CLEAN_STEPS} SELECT {_RAW} FROM ids"

CLEANING_AUDIT = f"""WITH {CLEAN_STEPS},
counts AS (
  SELECT (SELECT count(*) FROM invoice_lines) AS raw, (SELECT count(*) FROM complete) AS c1,
         (SELECT count(*) FROM dedup) AS c2,
         (SELECT count(*) FROM ids WHERE NOT starts_with(InvoiceNo, 'C')) AS c3,
         (SELECT count(*) FROM amt) AS c4, (SELECT count(*) FROM p1) AS c5,
         (SELECT count(*) FROM p2) AS c6, (SELECT count(*) FROM p3) AS c7)
SELECT * FROM (
  SELECT 1 AS step_order, 'missing_values' AS step, raw - c1 AS rows_removed, c1 AS rows_after FROM counts
  UNION ALL SELECT 2, 'duplicates', c1 - c2, c2 FROM counts
  UNION ALL SELECT 3, 'cancellations', c2 - c3, c3 FROM counts
  UNION ALL SELECT 4, 'nonpositive', c3 - c4, c4 FROM counts
  UNION ALL SELECT 5, 'outliers_quantity', c4 - c5, c5 FROM counts
  UNION ALL SELECT 6, 'outliers_unitprice', c5 - c6, c6 FROM counts
  UNION ALL SELECT 7, 'outliers_totalamount', c6 - c7, c7 FROM counts
  UNION ALL SELECT 8, 'final', 0, c7 FROM counts)"""

_MODE = """(SELECT CustomerID, {col} FROM (
    SELECT CustomerID, {col}, row_number() OVER (PARTITION BY CustomerID ORDER BY count(*) DESC, {col}) AS rn
    FROM clean GROUP BY CustomerID, {col}) WHERE rn = 1)"""

CUSTOMER_TOTALS = f"""WITH {CLEAN_STEPS}
SELECT CustomerID, count(*) AS Total_Transactions, sum(amount_u) / 10000.0 AS TotalAmount,
       CAST(max(InvoiceDate) AS DATE) AS LastPurchaseDate,
       count(DISTINCT StockCode) AS Unique_Products_Purchased
FROM clean GROUP BY CustomerID"""

FAVORITE_WEEKDAY = f"WITH {CLEAN_STEPS} SELECT * FROM {_MODE.format(col='DayOfWeek')}"

FAVORITE_HOUR = f"WITH {CLEAN_STEPS} SELECT * FROM {_MODE.format(col='Hour')}"

CUSTOMER_MAIN_COUNTRY = f"WITH {CLEAN_STEPS} SELECT * FROM {_MODE.format(col='Country')}"

CUSTOMER_PROFILE = f"""WITH {CLEAN_STEPS},
totals AS ({CUSTOMER_TOTALS.split(CLEAN_STEPS, 1)[1]})
SELECT t.*, w.DayOfWeek, h.Hour FROM totals t
JOIN {_MODE.format(col='DayOfWeek')} w USING (CustomerID)
JOIN {_MODE.format(col='Hour')} h USING (CustomerID)"""

CUSTOMER_AGGREGATES = f"""WITH {CLEAN_STEPS}
SELECT CustomerID, count(DISTINCT InvoiceNo) AS Total_Transactions, sum(amount_u) / 10000.0 AS Total_Amount,
       CAST(sum(Quantity) AS BIGINT) AS Total_Items, count(DISTINCT StockCode) AS Unique_Products
FROM clean GROUP BY CustomerID"""

_FEATURES = f"""features AS (
  SELECT a.CustomerID, a.Total_Transactions, a.m_u, a.Total_Items, a.Unique_Products, c.Country,
         a.m_u / 10000.0 / a.Total_Transactions AS Avg_Transaction_Value,
         a.LastPurchaseDate, a.FirstPurchaseDate,
         CAST(floor(date_diff('microsecond', a.FirstPurchaseDate, a.LastPurchaseDate) / 86400000000.0) AS BIGINT)
           AS Customer_Lifetime_Days
  FROM (SELECT CustomerID, count(DISTINCT InvoiceNo) AS Total_Transactions, sum(amount_u) AS m_u,
               CAST(sum(Quantity) AS BIGINT) AS Total_Items, count(DISTINCT StockCode) AS Unique_Products,
               max(InvoiceDate) AS LastPurchaseDate, min(InvoiceDate) AS FirstPurchaseDate
        FROM clean GROUP BY CustomerID) a
  JOIN {_MODE.format(col='Country')} c USING (CustomerID))"""

CUSTOMER_FEATURES = f"""WITH {CLEAN_STEPS}, {_FEATURES}
SELECT CustomerID, Total_Transactions, m_u / 10000.0 AS Total_Amount, Total_Items, Unique_Products, Country,
       Avg_Transaction_Value, LastPurchaseDate, FirstPurchaseDate, Customer_Lifetime_Days
FROM features"""

AVG_TRANSACTION_VALUE = f"WITH {CLEAN_STEPS}, {_FEATURES} SELECT CustomerID, Avg_Transaction_Value FROM features"

PURCHASE_SPAN = f"""WITH {CLEAN_STEPS}, {_FEATURES}
SELECT CustomerID, FirstPurchaseDate, LastPurchaseDate, Customer_Lifetime_Days FROM features"""

_AS_OF = "TIMESTAMP '2024-01-01 00:00:00'"
_RECENCY = f"CAST(floor(date_diff('microsecond', LastPurchaseDate, {_AS_OF}) / 86400000000.0) AS BIGINT)"

RECENCY = f"WITH {CLEAN_STEPS}, {_FEATURES} SELECT CustomerID, {_RECENCY} AS Recency FROM features"


def _bin(x: str, e: str) -> str:
    """Right-closed quartile bin of ``x`` from the edge row ``e`` (equal widths on ties)."""
    distinct = (
        f"({e}.lo < {e}.q1 AND {e}.q1 < {e}.q2 AND {e}.q2 < {e}.q3 AND {e}.q3 < {e}.hi)"
    )
    quart = f"(1 + CAST({x} > {e}.q1 AS INT) + CAST({x} > {e}.q2 AS INT) + CAST({x} > {e}.q3 AS INT))"
    width = f"(({e}.hi - {e}.lo) / 4.0)"
    equal = (
        f"(1 + CAST({x} > {e}.lo + {width} AS INT) + CAST({x} > {e}.lo + 2 * {width} AS INT)"
        f" + CAST({x} > {e}.lo + 3 * {width} AS INT))"
    )
    return f"(CASE WHEN {e}.lo = {e}.hi THEN 2 WHEN {distinct} THEN {quart} ELSE {equal} END)"


def _edges(name: str, src: str, col: str) -> str:
    return (
        f"{name} AS (SELECT min({col}) AS lo, quantile_cont({col}, 0.25) AS q1, quantile_cont({col}, 0.5) AS q2, "
        f"quantile_cont({col}, 0.75) AS q3, max({col}) AS hi FROM {src})"
    )


_SCORED = f"""metrics AS (SELECT *, {_RECENCY} AS Recency, Total_Transactions AS Frequency FROM features),
{_edges("er", "metrics", "Recency")},
{_edges("ef", "metrics", "Frequency")},
{_edges("em", "metrics", "m_u")},
scored AS (
  SELECT metrics.*, CAST({_bin("Recency", "er")} AS BIGINT) AS R_score,
         CAST(5 - {_bin("Frequency", "ef")} AS BIGINT) AS F_score,
         CAST(5 - {_bin("m_u", "em")} AS BIGINT) AS M_score
  FROM metrics, er, ef, em)"""

RFM_SCORES = f"""WITH {CLEAN_STEPS}, {_FEATURES}, {_SCORED}
SELECT CustomerID, Recency, Frequency, m_u / 10000.0 AS Monetary, R_score, F_score, M_score,
       R_score * 100 + F_score * 10 + M_score AS RFM_Score,
       strftime(LastPurchaseDate, '%Y-%m-%d') AS LastPurchaseDate,
       strftime(FirstPurchaseDate, '%Y-%m-%d') AS FirstPurchaseDate,
       Customer_Lifetime_Days, Avg_Transaction_Value, Country
FROM scored"""

RFM_RECORDS = f"""WITH {CLEAN_STEPS}, {_FEATURES}, {_SCORED}
SELECT CustomerID, Recency, Frequency, m_u / 10000.0 AS Monetary, R_score, F_score, M_score FROM scored"""

_ROUND2 = "CAST(round(CAST({x} AS DECIMAL(38,6)), 2) AS DOUBLE)"

RFM_METRICS = f"""WITH {CLEAN_STEPS}, {_FEATURES}, {_SCORED}
SELECT CustomerID, Recency, Frequency, m_u / 10000.0 AS Monetary FROM scored"""

RFM_SUMMARY = f"""WITH {CLEAN_STEPS}, {_FEATURES}, {_SCORED}
SELECT 'Recency' AS metric, {_ROUND2.format(x="avg(Recency)")} AS mean, CAST(min(Recency) AS DOUBLE) AS min,
       CAST(max(Recency) AS DOUBLE) AS max, count(*) AS customers FROM scored
UNION ALL
SELECT 'Frequency', {_ROUND2.format(x="avg(Frequency)")}, CAST(min(Frequency) AS DOUBLE),
       CAST(max(Frequency) AS DOUBLE), count(*) FROM scored
UNION ALL
SELECT 'Monetary', {_ROUND2.format(x="sum(m_u) / 10000.0 / count(*)")}, {_ROUND2.format(x="min(m_u) / 10000.0")},
       {_ROUND2.format(x="max(m_u) / 10000.0")}, count(*) FROM scored"""

_STATS = (
    "avg(Recency) AS recency_mean, CAST(min(Recency) AS DOUBLE) AS recency_min, "
    "CAST(max(Recency) AS DOUBLE) AS recency_max, avg(Frequency) AS frequency_mean, "
    "CAST(min(Frequency) AS DOUBLE) AS frequency_min, CAST(max(Frequency) AS DOUBLE) AS frequency_max, "
    "avg(m_u / 10000.0) AS monetary_mean, min(m_u) / 10000.0 AS monetary_min, max(m_u) / 10000.0 AS monetary_max"
)

SCORE_PAIR_GROUPS = f"""WITH {CLEAN_STEPS}, {_FEATURES}, {_SCORED}
SELECT 'FM' AS pair, 'Group_' || F_score || '_' || M_score AS grp, count(*) AS customers, {_STATS}
FROM scored GROUP BY F_score, M_score
UNION ALL
SELECT 'RM', 'Group_' || R_score || '_' || M_score, count(*), {_STATS} FROM scored GROUP BY R_score, M_score
UNION ALL
SELECT 'RF', 'Group_' || R_score || '_' || F_score, count(*), {_STATS} FROM scored GROUP BY R_score, F_score"""

NAMED_SCORE_SEGMENTS = f"""WITH {CLEAN_STEPS}, {_FEATURES}, {_SCORED}
SELECT segment, count(*) AS customers, {_STATS} FROM (
  SELECT *, CASE WHEN R_score <= 2 THEN 'Lost' WHEN R_score = 3 AND M_score = 4 THEN 'At Risk'
                 WHEN R_score = 3 THEN 'Cannot Lose Them' WHEN R_score = 4 AND M_score = 4 THEN 'Champions'
                 WHEN R_score = 4 THEN 'Loyal' END AS segment FROM scored)
WHERE segment IS NOT NULL GROUP BY segment"""

SALES_SUMMARY = f"""WITH {CLEAN_STEPS}
SELECT (SELECT count(DISTINCT CustomerID) FROM clean) AS total_customers,
       (SELECT count(DISTINCT StockCode) FROM clean) AS total_products,
       (SELECT count(DISTINCT InvoiceNo) FROM clean) AS total_transactions,
       (SELECT sum(amount_u) / 10000.0 FROM clean) AS total_sales,
       (SELECT avg(m) FROM (SELECT avg(amount_u) / 10000.0 AS m FROM clean GROUP BY InvoiceNo)) AS average_order_value,
       (SELECT sum(amount_u) / 10000.0 / count(DISTINCT InvoiceNo) FROM clean) AS mean_invoice_total"""

SALES_BY_COUNTRY = f"""WITH {CLEAN_STEPS}
SELECT Country AS country, count(*) AS transaction_count, count(DISTINCT CustomerID) AS customer_count,
       sum(amount_u) / 10000.0 AS total_sales, count(DISTINCT InvoiceNo) AS invoice_count
FROM clean GROUP BY Country"""

SALES_BY_MONTH = f"""WITH {CLEAN_STEPS}
SELECT Year, Month, count(*) AS Number_of_Records, sum(amount_u) / 10000.0 AS Sales,
       count(DISTINCT (InvoiceDate, CustomerID)) AS Unique_Customers, count(DISTINCT CustomerID) AS Distinct_Customers
FROM clean GROUP BY Year, Month"""

SALES_BY_WEEKDAY = f"""WITH {CLEAN_STEPS}
SELECT DayOfWeek, count(*) AS Number_of_Records, sum(amount_u) / 10000.0 AS Sales,
       count(DISTINCT CustomerID) AS Unique_Customers,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][DayOfWeek + 1] AS DayName
FROM clean GROUP BY DayOfWeek"""

SALES_BY_HOUR = f"""WITH {CLEAN_STEPS}
SELECT Hour, count(*) AS Number_of_Records, sum(amount_u) / 10000.0 AS Sales,
       count(DISTINCT CustomerID) AS Unique_Customers
FROM clean GROUP BY Hour"""

SALES_BY_CATEGORY = f"""WITH {CLEAN_STEPS}
SELECT ProductCategory, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(amount_u) / 10000.0 AS sales, count(DISTINCT InvoiceNo) AS invoices,
       count(DISTINCT CustomerID) AS customers
FROM clean GROUP BY ProductCategory"""

COUNTRY_MONTH_ROLLUP = f"""WITH {CLEAN_STEPS}
SELECT Country AS country, Year, Month, count(*) AS lines, sum(amount_u) / 10000.0 AS sales,
       count(DISTINCT CustomerID) AS customers
FROM clean GROUP BY GROUPING SETS ((Country, Year, Month), (Country), ())"""

TOP_CUSTOMERS_BY_COUNTRY = f"""WITH {CLEAN_STEPS}, {_FEATURES}
SELECT Country, CAST(rank AS INT) AS rank, CustomerID, m_u / 10000.0 AS Monetary, Total_Transactions AS Frequency
FROM (SELECT *, row_number() OVER (PARTITION BY Country ORDER BY m_u DESC, CustomerID) AS rank FROM features)
WHERE rank <= 10"""

PRODUCT_AFFINITY = f"""WITH {CLEAN_STEPS},
bought AS (SELECT DISTINCT InvoiceNo, StockCode FROM clean),
total AS (SELECT count(DISTINCT InvoiceNo) AS n FROM bought),
sold AS (SELECT StockCode, count(*) AS c FROM bought GROUP BY StockCode),
both_in AS (SELECT a.StockCode AS pa, b.StockCode AS pb, count(*) AS c
            FROM bought a JOIN bought b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode < b.StockCode GROUP BY ALL)
SELECT pa AS product_a, pb AS product_b, both_in.c AS invoices, both_in.c / n AS support,
       both_in.c / sa.c AS confidence_ab, both_in.c / sb.c AS confidence_ba,
       (both_in.c / n) / ((sa.c / n) * (sb.c / n)) AS lift
FROM both_in JOIN sold sa ON pa = sa.StockCode JOIN sold sb ON pb = sb.StockCode, total WHERE both_in.c * 100 >= n"""

SPEND_RANKING = f"""WITH {CLEAN_STEPS},
spent AS (SELECT CustomerID, sum(amount_u) AS u FROM clean GROUP BY CustomerID)
SELECT CustomerID, u / 10000.0 AS Monetary, row_number() OVER w AS spend_rank,
       sum(u) OVER w / 10000.0 AS cumulative_sales, sum(u) OVER w / (SELECT sum(u) FROM spent) AS cumulative_share
FROM spent WINDOW w AS (ORDER BY u DESC, CustomerID ROWS UNBOUNDED PRECEDING)"""

_MONTHS = """months AS (SELECT unnest(generate_series(date_trunc('month', min(InvoiceDate)), max(InvoiceDate),
                        INTERVAL 1 MONTH)) AS m FROM clean)"""

CUSTOMER_CHURN = f"""WITH {CLEAN_STEPS}, {_MONTHS},
marked AS (SELECT CustomerID, InvoiceDate AS t, CASE WHEN t < lag(t) OVER w + INTERVAL 90 DAY THEN 0 ELSE 1 END AS fresh
           FROM (SELECT DISTINCT CustomerID, InvoiceDate FROM clean)
           WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDate)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY CustomerID ORDER BY t ROWS UNBOUNDED PRECEDING) AS k FROM marked),
spans AS (SELECT CustomerID, k, min(t) AS b, max(t) + INTERVAL 90 DAY AS e FROM numbered GROUP BY ALL),
counted AS (
  SELECT m, count(*) FILTER (b < m AND e >= m) AS opening,
         count(*) FILTER (k = 1 AND b >= m AND b < m + INTERVAL 1 MONTH) AS new_customers,
         count(*) FILTER (k > 1 AND b >= m AND b < m + INTERVAL 1 MONTH) AS returned,
         count(*) FILTER (e >= m AND e < m + INTERVAL 1 MONTH) AS lapsed,
         count(DISTINCT CustomerID) FILTER (b < m + INTERVAL 1 MONTH AND e >= m) AS active
  FROM months, spans GROUP BY m)
SELECT CAST(m AS DATE) AS month, opening, new_customers, returned, lapsed, active,
       CASE WHEN opening > 0 THEN lapsed / opening END AS churn_rate FROM counted"""

ROLLING_ACTIVE_CUSTOMERS = f"""WITH {CLEAN_STEPS},
visits AS (SELECT DISTINCT CustomerID, Country, CAST(InvoiceDate AS DATE) AS d FROM clean),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM visits),
grid AS (SELECT day, Country FROM days, (SELECT DISTINCT Country FROM visits))
SELECT day, grid.Country, count(DISTINCT CustomerID) AS customers
FROM grid LEFT JOIN visits v ON v.Country = grid.Country AND d <= day AND d > day - 90 GROUP BY ALL
UNION ALL
SELECT day, NULL, count(DISTINCT CustomerID) FROM days LEFT JOIN visits ON d <= day AND d > day - 90 GROUP BY ALL"""

DATE_RANGE_CUSTOMERS = f"""WITH {CLEAN_STEPS}, {_MONTHS},
ranges AS (SELECT a.m AS s, b.m + INTERVAL 1 MONTH AS e FROM months a JOIN months b ON a.m <= b.m),
firsts AS (SELECT CustomerID, min(InvoiceDate) AS first FROM clean GROUP BY ALL)
SELECT CAST(s AS DATE) AS range_start, CAST(e - INTERVAL 1 DAY AS DATE) AS range_end, count(CustomerID) AS lines,
       coalesce(sum(amount_u), 0) / 10000.0 AS sales, count(DISTINCT CustomerID) AS customers,
       count(DISTINCT CustomerID) FILTER (first < s) AS returning_customers
FROM ranges LEFT JOIN (SELECT * FROM clean JOIN firsts USING (CustomerID)) ON InvoiceDate >= s AND InvoiceDate < e
GROUP BY s, e"""

CUSTOMER_SESSIONS = f"""WITH
first AS (SELECT * FROM line_feed QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at, batch_id) = 1),
timed AS (SELECT *, {_NORMALIZED_ID} AS customer, strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS t FROM first),
counted AS (SELECT * FROM timed WHERE NOT starts_with(InvoiceNo, 'C') AND Quantity > 0 AND UnitPrice > 0
            AND customer IS NOT NULL AND received_at <= date_trunc('hour', t) + INTERVAL 49 HOUR),
times AS (SELECT DISTINCT customer, t FROM counted),
marked AS (SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY customer ORDER BY t) + INTERVAL 24 HOUR THEN 0 ELSE 1 END AS b
           FROM times),
numbered AS (SELECT customer, t, sum(b) OVER (PARTITION BY customer ORDER BY t) AS k FROM marked)
SELECT customer AS CustomerID, min(t) AS session_start, max(t) AS session_end, count(DISTINCT InvoiceNo) AS invoices,
       count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       sum(Quantity * CAST(round(UnitPrice * 10000) AS BIGINT)) / 10000.0 AS sales
FROM counted JOIN numbered USING (customer, t) GROUP BY customer, k"""

NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL{extra}) AS nulls FROM rfm_snapshot"
    for c, extra in [
        ("CustomerID", ""), ("Frequency", " OR isnan(Frequency)"), ("Monetary", " OR isnan(Monetary)"),
        ("Total_Items", " OR isnan(Total_Items)"), ("Unique_Products", " OR isnan(Unique_Products)"),
        ("Country", ""), ("Avg_Transaction_Value", " OR isnan(Avg_Transaction_Value)"),
        ("LastPurchaseDate", ""), ("FirstPurchaseDate", ""),
        ("Customer_Lifetime_Days", " OR isnan(Customer_Lifetime_Days)"), ("Recency", " OR isnan(Recency)"),
        ("R_score", ""), ("F_score", ""), ("M_score", ""), ("RFM_Score", ""),
    ]
)

_MODEL_MEANS = """SELECT model_id, Cluster, Recency AS R, Frequency AS F, Monetary AS M,
       avg(Recency) OVER w AS mR, avg(Frequency) OVER w AS mF, avg(Monetary) OVER w AS mM,
       stddev_samp(Recency) OVER w AS sR, stddev_samp(Frequency) OVER w AS sF, stddev_samp(Monetary) OVER w AS sM
FROM (SELECT DISTINCT model_id, Cluster, Recency, Frequency, Monetary FROM segment_models)
WINDOW w AS (PARTITION BY model_id)"""

CLUSTER_TYPE = f"""SELECT model_id, Cluster,
  CASE WHEN R < mR AND F > mF AND M > mM THEN 'Best Customers'
       WHEN R > mR AND F < mF THEN 'Lost Customers'
       WHEN R < mR AND M > mM THEN 'Big Spenders'
       WHEN F > mF THEN 'Loyal Customers'
       WHEN R < mR THEN 'New Customers'
       ELSE 'Average Customers' END AS Cluster_Type
FROM ({_MODEL_MEANS})"""

_Z = f"""SELECT model_id, Cluster,
  CASE WHEN sR > 0 THEN (R - mR) / sR END AS z_recency,
  CASE WHEN sF > 0 THEN (F - mF) / sF END AS z_frequency,
  CASE WHEN sM > 0 THEN (M - mM) / sM END AS z_monetary
FROM ({_MODEL_MEANS})"""

CENTRE_ZSCORES = _Z

CLUSTER_TRAITS = f"""SELECT model_id, Cluster,
  CASE WHEN z_recency < -0.5 THEN 'Recent customers' WHEN z_recency > 0.5 THEN 'Less recent customers' END AS recency_trait,
  CASE WHEN z_frequency > 0.5 THEN 'High frequency shoppers' WHEN z_frequency < -0.5 THEN 'Low frequency shoppers' END
    AS frequency_trait,
  CASE WHEN z_monetary > 0.5 THEN 'High spenders' WHEN z_monetary < -0.5 THEN 'Low spenders' END AS monetary_trait
FROM ({_Z})"""

CLUSTER_PERSONA = f"""SELECT model_id, Cluster,
  CASE WHEN zR < -0.5 AND zF > 0.5 AND zM > 0.5 THEN 'Best Customers'
       WHEN zR < 0 AND zF > 0 AND zM > 0 THEN 'Loyal Customers'
       WHEN zR < -0.5 AND zF < 0 AND zM > 0 THEN 'Big Spenders'
       WHEN zR > 0.5 AND zF > 0 AND zM > 0 THEN 'Lost Valuable Customers'
       WHEN zR > 0.5 AND zF < 0 AND zM < 0 THEN 'Lost Customers'
       WHEN zR < 0 AND zF < 0 AND zM < 0 THEN 'New/Low-Value Customers' END AS persona
FROM (SELECT model_id, Cluster, z_recency AS zR, z_frequency AS zF, z_monetary AS zM FROM ({_Z}))"""

#: Query name -> reference statement.
STATEMENTS: dict[str, str] = {
    "clean_transactions": CLEAN_TRANSACTIONS,
    "unique_items_per_invoice": CLEAN_TRANSACTIONS,
    "drop_duplicates": DROP_DUPLICATES,
    "normalize_ids": NORMALIZE_IDS,
    "cleaning_audit": CLEANING_AUDIT,
    "customer_totals": CUSTOMER_TOTALS,
    "favorite_weekday": FAVORITE_WEEKDAY,
    "favorite_hour": FAVORITE_HOUR,
    "customer_main_country": CUSTOMER_MAIN_COUNTRY,
    "customer_profile": CUSTOMER_PROFILE,
    "customer_aggregates": CUSTOMER_AGGREGATES,
    "customer_features": CUSTOMER_FEATURES,
    "avg_transaction_value": AVG_TRANSACTION_VALUE,
    "purchase_span": PURCHASE_SPAN,
    "recency": RECENCY,
    "rfm_scores": RFM_SCORES,
    "rfm_job": RFM_SCORES,
    "rfm_records": RFM_RECORDS,
    "rfm_metrics": RFM_METRICS,
    "rfm_summary": RFM_SUMMARY,
    "score_pair_groups": SCORE_PAIR_GROUPS,
    "named_score_segments": NAMED_SCORE_SEGMENTS,
    "sales_summary": SALES_SUMMARY,
    "sales_by_country": SALES_BY_COUNTRY,
    "sales_by_month": SALES_BY_MONTH,
    "sales_by_weekday": SALES_BY_WEEKDAY,
    "sales_by_hour": SALES_BY_HOUR,
    "sales_by_category": SALES_BY_CATEGORY,
    "country_month_rollup": COUNTRY_MONTH_ROLLUP,
    "top_customers_by_country": TOP_CUSTOMERS_BY_COUNTRY,
    "product_affinity": PRODUCT_AFFINITY,
    "spend_ranking": SPEND_RANKING,
    "customer_churn": CUSTOMER_CHURN,
    "stream_customer_sessions": CUSTOMER_SESSIONS,
    "rolling_active_customers": ROLLING_ACTIVE_CUSTOMERS,
    "date_range_customers": DATE_RANGE_CUSTOMERS,
    "null_counts": NULL_COUNTS,
    "cluster_type": CLUSTER_TYPE,
    "centre_zscores": CENTRE_ZSCORES,
    "cluster_traits": CLUSTER_TRAITS,
    "cluster_persona": CLUSTER_PERSONA,
}
