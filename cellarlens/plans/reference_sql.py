"""Reference SQL for the main jobs, written independently of the Spark plans.

Each constant is a complete query over the raw tables (registered as views
under their table names) that states what the matching job returns. Tests
run them in DuckDB and compare the results with the Spark jobs. They are
plain restatements of the definitions: a second, straightforward reading of
the same rules, not an execution path of the library.
"""

from __future__ import annotations

from ..sources.schemas import RAW_TABLES, raw_schema

# Per-SKU yearly summary as a common table expression.
_SUMMARY_CTE = r"""
product_summary AS (
  WITH p AS (
    SELECT ProductId, sum(Quantity) AS q, sum(Dollars) AS d
    FROM purchases WHERE PurchasePrice > 0 GROUP BY ProductId),
  s AS (
    SELECT ProductId, sum(SalesQuantity) AS q, sum(SalesDollars) AS d,
           sum(SalesQuantity * CAST(round(SalesPrice * 100) AS BIGINT)) AS cents
    FROM store_sales WHERE SalesPrice > 0 GROUP BY ProductId),
  j AS (
    SELECT m.ProductId,
           regexp_replace(m.Description, '^\s+|\s+$', '', 'g') AS Description,
           m.VendorNumber,
           regexp_replace(m.VendorName, '^\s+|\s+$', '', 'g') AS VendorName,
           CAST(coalesce(m.Volume, 0) AS INTEGER) AS Volume_ml,
           CAST(coalesce(m.Price, 0) AS DECIMAL(10,2)) AS ActualPrice,
           CAST(coalesce(m.PurchasePrice, 0) AS DECIMAL(10,2)) AS PurchasePrice,
           CAST(coalesce(p.q, 0) AS BIGINT) AS TotalQuantityPurchased,
           CAST(coalesce(p.d, 0) AS DECIMAL(20,2)) AS TotalPurchaseDollars,
           CAST(coalesce(CASE WHEN s.q <> 0 THEN
                  sign(s.cents) * sign(s.q) * ((2 * abs(s.cents) + abs(s.q)) // (2 * abs(s.q))) / 100.0
                END, 0) AS DECIMAL(10,2)) AS SalesPrice,
           CAST(coalesce(s.q, 0) AS BIGINT) AS TotalQuantitySold,
           CAST(coalesce(s.d, 0) AS DECIMAL(20,2)) AS TotalSalesDollars
    FROM purchase_prices m JOIN p USING (ProductId) JOIN s USING (ProductId))
  SELECT *,
         CAST(TotalSalesDollars - PurchasePrice * TotalQuantitySold AS DECIMAL(20,2)) AS GrossProfit,
         round_even(CASE WHEN TotalSalesDollars <> 0
                    THEN CAST(TotalSalesDollars - PurchasePrice * TotalQuantitySold AS DOUBLE) * 100
                         / CAST(TotalSalesDollars AS DOUBLE) ELSE 0 END * 100, 0) / 100 AS GrossProfitMargin
  FROM j)"""

# SKU-by-month ledger for 2024 as a common table expression.
_LEDGER_CTE = r"""
ledger AS (
  WITH months AS (
    SELECT CAST(DATE '2024-01-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS m FROM range(12) t(i)),
  skus AS (SELECT DISTINCT ProductId FROM purchase_prices),
  pm AS (
    SELECT ProductId, CAST(date_trunc('month', ReceivingDate) AS DATE) AS m, sum(Quantity) AS q
    FROM purchases WHERE ReceivingDate >= DATE '2024-01-01' AND ReceivingDate < DATE '2025-01-01'
    GROUP BY ALL),
  sm AS (
    SELECT ProductId, CAST(date_trunc('month', SalesDate) AS DATE) AS m, sum(SalesQuantity) AS q
    FROM store_sales WHERE SalesDate >= DATE '2024-01-01' AND SalesDate < DATE '2025-01-01'
    GROUP BY ALL),
  op AS (SELECT ProductId, sum(onHand) AS I FROM begin_inventory GROUP BY ProductId),
  g AS (
    SELECT k.ProductId, mo.m, coalesce(pm.q, 0) AS pq, coalesce(sm.q, 0) AS sq, op.I
    FROM skus k CROSS JOIN months mo
    LEFT JOIN pm ON pm.ProductId = k.ProductId AND pm.m = mo.m
    LEFT JOIN sm ON sm.ProductId = k.ProductId AND sm.m = mo.m
    LEFT JOIN op ON op.ProductId = k.ProductId)
  SELECT ProductId, m AS month_startdate,
         CAST(I + sum(pq - sq) OVER w - (pq - sq) AS BIGINT) AS OpeningStock,
         CAST(pq AS BIGINT) AS PurchaseQuantity, CAST(sq AS BIGINT) AS SalesQuantity,
         CAST(I + sum(pq - sq) OVER w AS BIGINT) AS ClosingStock
  FROM g WINDOW w AS (PARTITION BY ProductId ORDER BY m ROWS UNBOUNDED PRECEDING))"""

_OPENING_CTE = r"""
opening AS (SELECT ProductId, sum(onHand) AS OpeningStock FROM begin_inventory GROUP BY ProductId)"""

_VALUATION_CTE = r"""
valuation AS (
  SELECT l.ProductId, l.month_startdate, coalesce(l.OpeningStock, 0) AS OpeningStock,
         l.PurchaseQuantity, l.SalesQuantity, coalesce(l.ClosingStock, 0) AS ClosingStock,
         s.PurchasePrice, s.SalesPrice,
         l.SalesQuantity * CAST(s.PurchasePrice AS DOUBLE) AS COGS,
         CAST(coalesce(l.OpeningStock, 0) + coalesce(l.ClosingStock, 0) AS DOUBLE)
           * CAST(s.PurchasePrice AS DOUBLE) / 2 AS AvgInventoryValue,
         CAST(s.SalesPrice AS DOUBLE) * l.SalesQuantity AS Revenue
  FROM ledger l JOIN product_summary s USING (ProductId))"""

_VENDOR_CTE = r"""
vendor_summary AS (
  WITH s AS (
    SELECT ps.*, coalesce(o.OpeningStock, 0) AS O
    FROM product_summary ps LEFT JOIN opening o USING (ProductId)
    WHERE ps.VendorNumber IS NOT NULL AND ps.VendorName IS NOT NULL),
  v AS (
    SELECT VendorNumber, VendorName,
           quantile_cont(CAST(PurchasePrice AS DOUBLE), 0.5) AS MedianPurchasePrice,
           CAST(sum(TotalPurchaseDollars) AS DECIMAL(20,2)) AS TotalPurchaseDollars,
           CAST(sum(TotalSalesDollars) AS DECIMAL(20,2)) AS TotalSalesDollars,
           CAST(sum(GrossProfit) AS DECIMAL(20,2)) AS GrossProfit,
           CAST(sum(TotalQuantityPurchased) AS BIGINT) AS TotalQuantityPurchased,
           CAST(sum(TotalQuantitySold) AS BIGINT) AS TotalQuantitySold,
           CAST(sum(O) AS BIGINT) AS BeginningInv
    FROM s GROUP BY VendorNumber, VendorName)
  SELECT *,
    round_even(CAST(GrossProfit AS DOUBLE) * 100 / nullif(CAST(TotalSalesDollars AS DOUBLE), 0) * 100, 0) / 100
      AS GrossProfitMargin,
    round_even(CAST(TotalQuantitySold AS DOUBLE)
      / nullif(CAST(TotalQuantityPurchased + BeginningInv AS DOUBLE), 0) * 100, 0) / 100 AS SellThroughRatio,
    round_even(CAST(TotalSalesDollars AS DOUBLE) * 100
      / nullif(CAST(sum(TotalSalesDollars) OVER () AS DOUBLE), 0) * 100, 0) / 100 AS SalesSharePct,
    round_even(CAST(TotalPurchaseDollars AS DOUBLE) * 100
      / nullif(CAST(sum(TotalPurchaseDollars) OVER () AS DOUBLE), 0) * 100, 0) / 100 AS PurchaseSharePct,
    round_even(CAST(GrossProfit AS DOUBLE) * 100
      / nullif(CAST(sum(GrossProfit) OVER () AS DOUBLE), 0) * 100, 0) / 100 AS ProfitSharePct
  FROM v)"""

_PACK_CTE = r"""
pack_summary AS (
  WITH s AS (
    SELECT ps.*, coalesce(o.OpeningStock, 0) AS O
    FROM product_summary ps LEFT JOIN opening o USING (ProductId) WHERE ps.Description IS NOT NULL),
  p AS (
    SELECT Description, Volume_ml,
           (CAST(sum(ActualPrice) AS DOUBLE) / count(ActualPrice)) AS AvgActualPrice,
           (CAST(sum(PurchasePrice) AS DOUBLE) / count(PurchasePrice)) AS AvgPurchasePrice,
           (CAST(sum(SalesPrice) AS DOUBLE) / count(SalesPrice)) AS AvgSalesPrice,
           CAST(sum(TotalQuantityPurchased) AS BIGINT) AS TotalQuantityPurchased,
           CAST(sum(TotalQuantitySold) AS BIGINT) AS TotalQuantitySold,
           CAST(sum(TotalPurchaseDollars) AS DECIMAL(20,2)) AS TotalPurchaseDollars,
           CAST(sum(TotalSalesDollars) AS DECIMAL(20,2)) AS TotalSalesDollars,
           CAST(sum(GrossProfit) AS DECIMAL(20,2)) AS GrossProfit,
           CAST(sum(O) AS BIGINT) AS BeginningInv
    FROM s GROUP BY Description, Volume_ml)
  SELECT *,
    round_even(CAST(GrossProfit AS DOUBLE) * 100 / nullif(CAST(TotalSalesDollars AS DOUBLE), 0) * 100, 0) / 100
      AS GrossProfitMargin,
    round_even(CAST(TotalQuantitySold AS DOUBLE)
      / nullif(CAST(TotalQuantityPurchased + BeginningInv AS DOUBLE), 0) * 100, 0) / 100 AS SellThroughRatio,
    CAST(TotalSalesDollars AS DOUBLE) * 100 / nullif(CAST(sum(TotalSalesDollars) OVER () AS DOUBLE), 0)
      AS SalesContribution,
    CAST(TotalPurchaseDollars AS DOUBLE) * 100 / nullif(CAST(sum(TotalPurchaseDollars) OVER () AS DOUBLE), 0)
      AS PurchaseContribution,
    CAST(GrossProfit AS DOUBLE) * 100 / nullif(CAST(sum(GrossProfit) OVER () AS DOUBLE), 0) AS ProfitContribution
  FROM p)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


PRODUCT_SUMMARY_SQL = _with(_SUMMARY_CTE) + "SELECT * FROM product_summary"

MONTHLY_LEDGER_SQL = _with(_LEDGER_CTE) + "SELECT * FROM ledger"

VENDOR_SUMMARY_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE) + "SELECT * FROM vendor_summary"

TOP_BOTTOM_VENDORS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE) + r"""
SELECT * FROM (
  SELECT 'top' AS Side, CAST(row_number() OVER (ORDER BY TotalSalesDollars DESC, VendorNumber, VendorName)
         AS INTEGER) AS Rank, VendorNumber, VendorName, TotalSalesDollars, GrossProfitMargin
  FROM vendor_summary
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY TotalSalesDollars ASC, VendorNumber, VendorName) AS INTEGER),
         VendorNumber, VendorName, TotalSalesDollars, GrossProfitMargin
  FROM vendor_summary) WHERE Rank <= 10"""

PACK_SUMMARY_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + "SELECT * FROM pack_summary"

ORDER_TOTALS_SQL = r"""
SELECT PONumber, CAST(sum(Quantity) AS BIGINT) AS PurchaseQuantity,
       CAST(sum(Dollars) AS DECIMAL(20,2)) AS PurchaseDollars,
       CAST(sum(Dollars) AS DOUBLE) / nullif(CAST(sum(Quantity) AS DOUBLE), 0) AS UnitCost
FROM purchases GROUP BY PONumber"""

MONTHLY_INVENTORY_TREND_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE) + r"""
SELECT month_startdate,
       CAST(sum(PurchaseQuantity) AS BIGINT) AS TotalPurchaseQty,
       CAST(sum(SalesQuantity) AS BIGINT) AS TotalSalesQty,
       CAST(sum(CAST(Revenue AS DECIMAL(38,9))) AS DOUBLE) AS TotalRevenue,
       CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) AS AvgInventoryValue,
       CAST(sum(CAST(COGS AS DECIMAL(38,9))) AS DOUBLE) / nullif(CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE), 0) AS InventoryTurnover,
       CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) * 30 / nullif(CAST(sum(CAST(COGS AS DECIMAL(38,9))) AS DOUBLE), 0) AS DOI,
       CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) / nullif(CAST(sum(CAST(SalesQuantity * CAST(SalesPrice AS DOUBLE) AS DECIMAL(38,9))) AS DOUBLE), 0) AS StockToSales,
       CAST(count(DISTINCT CASE WHEN OpeningStock > 0 AND SalesQuantity = 0 THEN ProductId END) AS DOUBLE) * 100
         / nullif(count(DISTINCT CASE WHEN OpeningStock > 0 THEN ProductId END), 0) AS InactiveInvPct,
       strftime(month_startdate, '%b') AS MonthName
FROM valuation GROUP BY month_startdate"""

UNSOLD_STREAK_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE) + r"""
SELECT ProductId,
       CAST(12 - coalesce(max(CASE WHEN NOT (OpeningStock > 5 AND SalesQuantity <= 5)
                                   THEN month(month_startdate) END), 0) AS INTEGER) AS UnsoldMonths
FROM valuation GROUP BY ProductId"""

PRODUCT_GMROI_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE) + r"""
SELECT ProductId, GrossProfit, AvgInventoryValue, GMROI,
       CASE WHEN GMROI >= 3 THEN 'High Return' WHEN GMROI >= 1 THEN 'Moderate Return'
            WHEN GMROI >= 0 THEN 'Low Return' ELSE 'Negative Return' END AS ROI_Category
FROM (SELECT ProductId, CAST(sum(CAST(Revenue - COGS AS DECIMAL(38,9))) AS DOUBLE) AS GrossProfit, (CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) / count(AvgInventoryValue)) AS AvgInventoryValue,
             CASE WHEN (CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) / count(AvgInventoryValue)) <> 0 THEN CAST(sum(CAST(Revenue - COGS AS DECIMAL(38,9))) AS DOUBLE) / (CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) / count(AvgInventoryValue)) ELSE 0 END
               AS GMROI
      FROM valuation GROUP BY ProductId)"""

SKU_SELL_THROUGH_SQL = _with(_SUMMARY_CTE, _OPENING_CTE) + r"""
SELECT s.ProductId, s.Description, s.TotalQuantitySold, s.TotalQuantityPurchased,
       CAST(o.OpeningStock AS BIGINT) AS OpeningStock,
       round_even(CAST(s.TotalQuantitySold AS DOUBLE)
         / nullif(CAST(s.TotalQuantityPurchased + o.OpeningStock AS DOUBLE), 0) * 100, 0) / 100 AS SellThroughRatio
FROM product_summary s LEFT JOIN opening o USING (ProductId)"""

PORTFOLIO_KPIS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE) + r"""
SELECT CAST(count(DISTINCT VendorNumber) AS BIGINT) AS TotalVendors,
       CAST(count(DISTINCT Description) AS BIGINT) AS TotalProducts,
       CAST(sum(TotalSalesDollars) AS DECIMAL(20,2)) AS TotalRevenue,
       CAST(sum(TotalPurchaseDollars) AS DECIMAL(20,2)) AS TotalPurchaseCost,
       CAST(sum(GrossProfit) AS DECIMAL(20,2)) AS TotalGrossProfit,
       CAST(sum(GrossProfit) AS DOUBLE) * 100 / nullif(CAST(sum(TotalSalesDollars) AS DOUBLE), 0)
         AS AvgProfitMarginPct,
       CAST(sum(TotalQuantitySold) AS BIGINT) AS TotalUnitsSold,
       CAST(sum(TotalQuantityPurchased) AS BIGINT) AS TotalUnitsPurchased,
       CAST(sum(TotalQuantitySold) AS DOUBLE) * 100
         / nullif(CAST(sum(TotalQuantityPurchased) + sum(coalesce(o.OpeningStock, 0)) AS DOUBLE), 0)
         AS SellThroughPct
FROM product_summary s LEFT JOIN opening o USING (ProductId)"""

DESCRIPTION_SKU_FREQUENCY_SQL = _with(_SUMMARY_CTE) + r"""
SELECT CAST(c AS BIGINT) AS SkuCount, CAST(count(*) AS BIGINT) AS NameCount
FROM (SELECT Description, count(*) AS c FROM product_summary WHERE Description IS NOT NULL GROUP BY Description)
GROUP BY c"""

STREAMING_SALES_TOTALS_SQL = r"""
SELECT ProductId, CAST(count(*) AS BIGINT) AS LineCount, CAST(sum(SalesQuantity) AS BIGINT) AS TotalQuantitySold,
       CAST(sum(SalesDollars) AS DECIMAL(20,2)) AS TotalSalesDollars,
       CAST(CASE WHEN sum(SalesQuantity) <> 0 THEN
         sign(sum(SalesQuantity * CAST(round(SalesPrice * 100) AS BIGINT))) * sign(sum(SalesQuantity))
         * ((2 * abs(sum(SalesQuantity * CAST(round(SalesPrice * 100) AS BIGINT))) + abs(sum(SalesQuantity)))
            // (2 * abs(sum(SalesQuantity)))) / 100.0 END AS DECIMAL(10,2)) AS SalesPrice
FROM store_sales WHERE SalesPrice > 0 GROUP BY ProductId"""

STREAMING_MONTHLY_MOVEMENTS_SQL = r"""
SELECT ProductId, CAST(date_trunc('month', SalesDate) AS DATE) AS month_startdate,
       CAST(sum(SalesQuantity) AS BIGINT) AS SalesQuantity, CAST(count(*) AS BIGINT) AS LineCount
FROM store_sales WHERE SalesDate >= DATE '2024-01-01' AND SalesDate < DATE '2025-01-01'
GROUP BY ALL"""

DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST((SELECT count(*) FROM {t}) AS BIGINT) AS row_count, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS distinct_rows, "
    f"CAST((SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) "
    f"AS duplicate_rows"
    for t in ("begin_inventory", "end_inventory", "purchase_prices", "vendor_invoice", "purchases", "store_sales"))


# SKU rows of the summary with their SKU-level price band, as a common table expression.
_SKU_BAND_CTE = r"""
sku_bands AS (
  WITH u AS (
    SELECT *, CASE WHEN Volume_ml = 0 THEN CAST('Infinity' AS DOUBLE)
                   ELSE CAST(SalesPrice AS DOUBLE) / Volume_ml END AS x
    FROM product_summary),
  r AS (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS m FROM u),
  e AS (SELECT max(CASE WHEN rn = ((m - 1) * 40) // 100 + 1 THEN x END) AS s40,
               max(CASE WHEN rn = ((m - 1) * 75) // 100 + 1 THEN x END) AS s75,
               max(CASE WHEN rn = ((m - 1) * 95) // 100 + 1 THEN x END) AS s95 FROM r)
  SELECT u.*, CASE WHEN x <= s40 THEN 'Budget' WHEN x <= s75 THEN 'Mid-range'
                   WHEN x <= s95 THEN 'Premium' ELSE 'Luxury' END AS PriceSegment
  FROM u, e)"""

_BENCHMARK_CTE = r"""
benchmarks AS (
  SELECT PriceSegment,
         CAST(sum(PurchasePrice) AS DOUBLE) / nullif(CAST(sum(Volume_ml) AS DOUBLE), 0) AS BandCostPerml,
         CAST(sum(GrossProfit) AS DOUBLE) * 100 / nullif(CAST(sum(TotalSalesDollars) AS DOUBLE), 0) AS BandMargin
  FROM sku_bands GROUP BY PriceSegment)"""

_GAPS_CTE = r"""
gaps AS (
  SELECT b.*, CAST(b.PurchasePrice AS DOUBLE) / nullif(CAST(b.Volume_ml AS DOUBLE), 0) AS PurchasePrice_perml,
         (CAST(b.PurchasePrice AS DOUBLE) / nullif(CAST(b.Volume_ml AS DOUBLE), 0) - k.BandCostPerml)
           / nullif(k.BandCostPerml, 0) AS CostGapPerc,
         b.GrossProfitMargin - k.BandMargin AS MarginGap
  FROM sku_bands b LEFT JOIN benchmarks k USING (PriceSegment))"""

_WEIGHTED_CTE = r"""
weighted AS (
  WITH w AS (
    SELECT VendorName,
           CAST(sum(CAST(CASE WHEN CostGapPerc IS NOT NULL THEN CostGapPerc * CAST(TotalQuantityPurchased * Volume_ml AS DOUBLE) END AS DECIMAL(38,9))) AS DOUBLE)
             / nullif(CAST(sum(TotalQuantityPurchased * Volume_ml) AS DOUBLE), 0)
             AS Weighted_CostGap,
           CAST(sum(CAST(CASE WHEN MarginGap IS NOT NULL THEN MarginGap * CAST(TotalSalesDollars AS DOUBLE) END AS DECIMAL(38,9))) AS DOUBLE)
             / nullif(CAST(sum(TotalSalesDollars) AS DOUBLE), 0) AS Weighted_MarginGap,
           CAST(sum(TotalSalesDollars) AS DECIMAL(20,2)) AS TotalSales
    FROM gaps WHERE VendorName IS NOT NULL GROUP BY VendorName)
  SELECT *, CAST(TotalSales AS DOUBLE) * 100 / nullif(CAST(sum(TotalSales) OVER () AS DOUBLE), 0)
              AS SalesContribution
  FROM w)"""

MONTHLY_INVENTORY_VALUATION_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE) + r"""
SELECT ProductId, month_startdate, CAST(OpeningStock AS BIGINT) AS OpeningStock, PurchaseQuantity, SalesQuantity,
       CAST(ClosingStock AS BIGINT) AS ClosingStock, PurchasePrice, SalesPrice, COGS, AvgInventoryValue, Revenue,
       CASE WHEN AvgInventoryValue <> 0 THEN COGS / AvgInventoryValue ELSE 0 END AS Turnover,
       Revenue - COGS AS GrossProfit
FROM valuation"""

INVENTORY_KPIS_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE) + r""",
per AS (
  SELECT ProductId,
         12 - coalesce(max(CASE WHEN NOT (OpeningStock > 5 AND SalesQuantity <= 5)
                                THEN month(month_startdate) END), 0) AS UnsoldMonths,
         sum(CASE WHEN month(month_startdate) = 1 THEN OpeningStock END) AS jan,
         CAST(sum(CAST(CASE WHEN month(month_startdate) = 1 THEN OpeningStock * CAST(PurchasePrice AS DOUBLE) END AS DECIMAL(38,9))) AS DOUBLE) AS jv,
         CAST(sum(CAST(CASE WHEN month(month_startdate) = 12 THEN ClosingStock * CAST(PurchasePrice AS DOUBLE) END AS DECIMAL(38,9))) AS DOUBLE) AS dv,
         CAST(sum(CAST(CASE WHEN month(month_startdate) = 12 THEN AvgInventoryValue END AS DECIMAL(38,9))) AS DOUBLE) AS dec_aiv,
         sum(SalesQuantity) AS sold, sum(PurchaseQuantity) AS bought, CAST(sum(CAST(COGS AS DECIMAL(38,9))) AS DOUBLE) AS cogs,
         CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) AS aiv
  FROM valuation GROUP BY ProductId),
k AS (SELECT CAST(sum(CAST(cogs AS DECIMAL(38,9))) AS DOUBLE) AS COGS, sum(sold) AS sold, sum(bought) AS bought, sum(jan) AS jan,
             (CAST(sum(CAST(jv AS DECIMAL(38,9))) AS DOUBLE) + CAST(sum(CAST(dv AS DECIMAL(38,9))) AS DOUBLE)) / 2 AS B,
             CAST(sum(CAST(CASE WHEN UnsoldMonths > 3 THEN dec_aiv END AS DECIMAL(38,9))) AS DOUBLE) AS dead, CAST(sum(CAST(aiv AS DECIMAL(38,9))) AS DOUBLE) AS aiv FROM per)
SELECT (SELECT CAST(sum(TotalSalesDollars) AS DOUBLE) FROM product_summary) AS Revenue,
       COGS,
       CAST(sold AS DOUBLE) * 100 / nullif(CAST(jan + bought AS DOUBLE), 0) AS SellThroughPct,
       B AS TwoPointAvgInventoryValue,
       round_even(COGS / nullif(B, 0) * 10, 0) / 10 AS InventoryTurnover,
       CAST(trunc(B * 365 / nullif(COGS, 0)) AS BIGINT) AS DaysOfInventory,
       coalesce(dead, 0) * 100 / nullif(B, 0) AS DeadStockPct,
       aiv / 12 AS MeanInventoryValue
FROM k"""

NAME_VOLUME_RANK_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r""",
names AS (
  SELECT Description, sum(TotalQuantitySold) AS q, CAST(sum(CAST(SalesContribution AS DECIMAL(38,9))) AS DOUBLE) AS sc,
         CAST(sum(CAST(PurchaseContribution AS DECIMAL(38,9))) AS DOUBLE) AS pc, CAST(sum(CAST(ProfitContribution AS DECIMAL(38,9))) AS DOUBLE) AS prc
  FROM pack_summary GROUP BY Description)
SELECT Description, CAST(q AS BIGINT) AS TotalQuantitySold, sc AS SalesContribution,
       pc AS PurchaseContribution, prc AS ProfitContribution,
       CAST(row_number() OVER w AS BIGINT) AS Position,
       CAST(sum(CAST(sc AS DECIMAL(38,9))) OVER (ORDER BY q DESC, Description ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS SalesContributionCum,
       CAST(row_number() OVER w AS DOUBLE) * 100 / count(*) OVER () AS PercRank
FROM names WINDOW w AS (ORDER BY q DESC, Description)"""

_LORENZ = r"""
lorenz AS (
  WITH per AS (
    SELECT ProductId, CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) AS v FROM valuation WHERE SalesQuantity > 0
    GROUP BY ProductId HAVING CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) > 0)
  SELECT ProductId, v AS InventoryValue, CAST(row_number() OVER w AS BIGINT) AS Rank,
         CAST(row_number() OVER w AS DOUBLE) / count(*) OVER () AS RankShare,
         CAST(sum(CAST(v AS DECIMAL(38,9))) OVER (ORDER BY v, ProductId ROWS UNBOUNDED PRECEDING) AS DOUBLE) / CAST(sum(CAST(v AS DECIMAL(38,9))) OVER () AS DOUBLE) AS CumValueShare
  FROM per WINDOW w AS (ORDER BY v, ProductId))"""

INVENTORY_LORENZ_CURVE_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE, _LORENZ) + "SELECT * FROM lorenz"

INVENTORY_GINI_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE, _LORENZ) + r"""
SELECT round_even((2 * CAST(sum(CAST(Rank * InventoryValue AS DECIMAL(38,9))) AS DOUBLE) / (count(*) * CAST(sum(CAST(InventoryValue AS DECIMAL(38,9))) AS DOUBLE))
                   - (count(*) + 1.0) / count(*)) * 1000, 0) / 1000 AS Gini,
       CAST(count(*) AS BIGINT) AS SkuCount
FROM lorenz"""

PACK_PRICE_BANDS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r""",
u AS (
  SELECT Description, Volume_ml, AvgSalesPrice / nullif(CAST(Volume_ml AS DOUBLE), 0) AS SalesPrice_perml,
         CASE WHEN Volume_ml = 0 THEN CAST('Infinity' AS DOUBLE) ELSE AvgSalesPrice / Volume_ml END AS x
  FROM pack_summary),
r AS (SELECT x, row_number() OVER (ORDER BY x) AS rn, count(*) OVER () AS m FROM u),
e AS (SELECT max(CASE WHEN rn = ((m - 1) * 40) // 100 + 1 THEN x END) AS s40,
             max(CASE WHEN rn = ((m - 1) * 75) // 100 + 1 THEN x END) AS s75,
             max(CASE WHEN rn = ((m - 1) * 95) // 100 + 1 THEN x END) AS s95 FROM r)
SELECT Description, Volume_ml, SalesPrice_perml,
       CASE WHEN x <= s40 THEN 'Budget' WHEN x <= s75 THEN 'Mid-range' WHEN x <= s95 THEN 'Premium'
            ELSE 'Luxury' END AS PriceSegment
FROM u, e"""

VENDOR_PRIORITY_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE) + r""",
v AS (
  SELECT VendorNumber, VendorName, CAST(TotalSalesDollars AS DOUBLE) AS s, GrossProfitMargin AS g,
         SellThroughRatio AS t,
         CAST(TotalQuantityPurchased + BeginningInv - TotalQuantitySold AS DOUBLE) * MedianPurchasePrice AS u
  FROM vendor_summary),
mm AS (SELECT min(s) AS s0, max(s) AS s1, min(g) AS g0, max(g) AS g1, min(t) AS t0, max(t) AS t1,
              min(u) AS u0, max(u) AS u1 FROM v),
scored AS (
  SELECT VendorNumber, VendorName, u AS UnsoldValue,
         0.3 * ((s - s0) / nullif(s1 - s0, 0)) + 0.3 * ((g - g0) / nullif(g1 - g0, 0))
         + 0.2 * ((t - t0) / nullif(t1 - t0, 0)) + 0.2 * (1 - (u - u0) / nullif(u1 - u0, 0)) AS VEI
  FROM v, mm),
e AS (SELECT quantile_cont(VEI, 0.3) AS e30, quantile_cont(VEI, 0.7) AS e70 FROM scored)
SELECT VendorNumber, VendorName, UnsoldValue, VEI,
       CASE WHEN VEI IS NULL THEN NULL WHEN VEI <= e30 THEN 'At-Risk' WHEN VEI <= e70 THEN 'Optimize'
            ELSE 'Strategic' END AS PrioritySegment
FROM scored, e"""

PROCUREMENT_ALLOCATION_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r""",
p AS (
  SELECT Description, Volume_ml, SellThroughRatio AS t, GrossProfitMargin AS g,
         CAST(GrossProfit AS DOUBLE) / nullif(CAST(TotalPurchaseDollars AS DOUBLE), 0) AS c
  FROM pack_summary),
mm AS (SELECT min(t) AS t0, max(t) AS t1, min(g) AS g0, max(g) AS g1, min(c) AS c0, max(c) AS c1 FROM p),
scored AS (
  SELECT Description, Volume_ml, c AS CapitalEfficiency,
         0.4 * ((t - t0) / nullif(t1 - t0, 0)) + 0.3 * ((g - g0) / nullif(g1 - g0, 0))
         + 0.3 * ((c - c0) / nullif(c1 - c0, 0)) AS AllocationScore
  FROM p, mm),
e AS (SELECT quantile_cont(AllocationScore, 0.3) AS e30, quantile_cont(AllocationScore, 0.8) AS e80 FROM scored)
SELECT Description, Volume_ml, CapitalEfficiency, AllocationScore,
       CASE WHEN AllocationScore IS NULL THEN NULL WHEN AllocationScore <= e30 THEN 'Deprioritize'
            WHEN AllocationScore <= e80 THEN 'Maintain' ELSE 'Increase' END AS AllocationSegment
FROM scored, e"""

PRICE_BAND_BENCHMARKS_SQL = _with(_SUMMARY_CTE, _SKU_BAND_CTE, _BENCHMARK_CTE) + r"""
SELECT l.PriceSegment, CAST(l.BandOrder AS INTEGER) AS BandOrder, b.BandCostPerml, b.BandMargin
FROM (VALUES ('Budget', 1), ('Mid-range', 2), ('Premium', 3), ('Luxury', 4)) l(PriceSegment, BandOrder)
LEFT JOIN benchmarks b USING (PriceSegment)"""

SKU_BENCHMARK_GAPS_SQL = _with(_SUMMARY_CTE, _SKU_BAND_CTE, _BENCHMARK_CTE, _GAPS_CTE) + r"""
SELECT ProductId, VendorName, PriceSegment, PurchasePrice_perml, CostGapPerc, MarginGap FROM gaps"""

VENDOR_WEIGHTED_GAPS_SQL = _with(_SUMMARY_CTE, _SKU_BAND_CTE, _BENCHMARK_CTE, _GAPS_CTE, _WEIGHTED_CTE) + r"""
SELECT VendorName, Weighted_CostGap, Weighted_MarginGap, TotalSales, SalesContribution FROM weighted"""

NEGOTIATION_ACTIONS_SQL = _with(_SUMMARY_CTE, _SKU_BAND_CTE, _BENCHMARK_CTE, _GAPS_CTE, _WEIGHTED_CTE) + r"""
SELECT VendorName, Weighted_CostGap, Weighted_MarginGap,
       CASE WHEN Weighted_CostGap IS NULL OR Weighted_MarginGap IS NULL THEN 'Unknown'
            WHEN Weighted_CostGap > 0 AND Weighted_MarginGap < 0 THEN 'Immediate Negotiation'
            WHEN Weighted_CostGap > 0 THEN 'Negotiation Opportunity'
            WHEN Weighted_MarginGap < 0 THEN 'No Negotiation (Fix Pricing)'
            ELSE 'No Negotiation (Strategic Vendor)' END AS NegotiationAction
FROM weighted"""

ORDER_SIZE_UNIT_COST_SQL = r"""
WITH o AS (
  SELECT PONumber, sum(Quantity) AS q, sum(Dollars) AS d,
         CAST(sum(Dollars) AS DOUBLE) / nullif(CAST(sum(Quantity) AS DOUBLE), 0) AS uc
  FROM purchases GROUP BY PONumber),
b AS (
  SELECT *, CASE WHEN q > 0 AND q <= 50 THEN 'Very Small' WHEN q > 50 AND q <= 500 THEN 'Small'
                 WHEN q > 500 AND q <= 5000 THEN 'Medium' WHEN q > 5000 AND q <= 20000 THEN 'Large'
                 WHEN q > 20000 THEN 'Bulk' END AS OrderSize
  FROM o),
a AS (
  SELECT OrderSize, count(*) AS n, CAST(sum(d) AS DOUBLE) / nullif(CAST(sum(q) AS DOUBLE), 0) AS WeightedAvg,
         quantile_cont(uc, 0.5) AS Median, quantile_cont(uc, 0.25) AS P25, quantile_cont(uc, 0.75) AS P75
  FROM b WHERE OrderSize IS NOT NULL GROUP BY OrderSize)
SELECT l.OrderSize, CAST(l.SizeOrder AS INTEGER) AS SizeOrder, CAST(coalesce(a.n, 0) AS BIGINT) AS OrderCount,
       a.WeightedAvg, a.Median, a.P25, a.P75
FROM (VALUES ('Very Small', 1), ('Small', 2), ('Medium', 3), ('Large', 4), ('Bulk', 5)) l(OrderSize, SizeOrder)
LEFT JOIN a USING (OrderSize)"""


_SKU_STATS_CTE = r"""
sku_stats AS (
  SELECT ProductId,
         12 - coalesce(max(CASE WHEN NOT (OpeningStock > 5 AND SalesQuantity <= 5)
                                THEN month(month_startdate) END), 0) AS UnsoldMonths,
         max(CASE WHEN month(month_startdate) = 12 THEN ClosingStock END) AS DecClosingStock,
         max(CASE WHEN month(month_startdate) = 12 THEN PurchasePrice END) AS DecPurchasePrice,
         CAST(sum(CAST(CASE WHEN month(month_startdate) = 12 THEN AvgInventoryValue END AS DECIMAL(38,9))) AS DOUBLE) AS DecAvgInventoryValue,
         sum(SalesQuantity) AS TotalSalesQty, CAST(sum(CAST(Revenue AS DECIMAL(38,9))) AS DOUBLE) AS TotalRevenue, CAST(sum(CAST(Revenue - COGS AS DECIMAL(38,9))) AS DOUBLE) AS GrossProfit,
         (CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) / count(AvgInventoryValue)) AS AvgInventoryValue
  FROM valuation GROUP BY ProductId)"""

_INV = (_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE, _SKU_STATS_CTE)

_GMROI_CTE = r"""
gmroi AS (
  SELECT ProductId, GrossProfit, AvgInventoryValue,
         CASE WHEN AvgInventoryValue <> 0 THEN GrossProfit / AvgInventoryValue ELSE 0 END AS GMROI
  FROM sku_stats)"""

_CLASS_CASE = r"""CASE WHEN GMROI >= 3 THEN 'High Return' WHEN GMROI >= 1 THEN 'Moderate Return'
                  WHEN GMROI >= 0 THEN 'Low Return' ELSE 'Negative Return' END"""

_VELOCITY_CASE = r"""CASE WHEN TotalSalesQty / 12.0 > 500 THEN 'Fast Movers'
                     WHEN TotalSalesQty / 12.0 > 30 THEN 'Medium Movers'
                     WHEN TotalSalesQty / 12.0 > 0 THEN 'Slow Movers' END"""

DEAD_STOCK_SKUS_SQL = _with(*_INV) + r"""
SELECT ProductId, CAST(UnsoldMonths AS INTEGER) AS UnsoldMonths, CAST(DecClosingStock AS BIGINT) AS ClosingStock,
       DecPurchasePrice AS PurchasePrice, DecAvgInventoryValue AS AvgInventoryValue
FROM sku_stats WHERE UnsoldMonths > 3"""

GMROI_CAPITAL_ALLOCATION_SQL = _with(*_INV, _GMROI_CTE) + r"""
SELECT l.c AS ROI_Category, CAST(l.o AS INTEGER) AS LabelOrder, a.v AS InventoryValue,
       a.v * 100 / nullif((SELECT CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) FROM gmroi), 0) AS CapitalPct
FROM (VALUES ('High Return', 1), ('Moderate Return', 2), ('Low Return', 3), ('Negative Return', 4)) l(c, o)
LEFT JOIN (SELECT """ + _CLASS_CASE + r""" AS c, CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) AS v FROM gmroi GROUP BY 1) a USING (c)"""

PRODUCT_VELOCITY_SQL = _with(*_INV) + r"""
SELECT ProductId, CAST(TotalSalesQty AS BIGINT) AS TotalSalesQty, TotalRevenue, AvgInventoryValue,
       TotalSalesQty / 12.0 AS SalesVelocity, """ + _VELOCITY_CASE + r""" AS VelocitySegment
FROM sku_stats"""

VELOCITY_CLASS_SHARES_SQL = _with(*_INV) + r""",
a AS (
  SELECT """ + _VELOCITY_CASE + r""" AS VelocitySegment, count(*) AS ProductCount, CAST(sum(CAST(TotalRevenue AS DECIMAL(38,9))) AS DOUBLE) AS Revenue,
         CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) AS InventoryValue
  FROM sku_stats GROUP BY 1 HAVING VelocitySegment IS NOT NULL)
SELECT VelocitySegment, CAST(ProductCount AS BIGINT) AS ProductCount, Revenue, InventoryValue,
       ProductCount * 100.0 / nullif(sum(ProductCount) OVER (), 0) AS ProductShare,
       Revenue * 100 / nullif(CAST(sum(CAST(Revenue AS DECIMAL(38,9))) OVER () AS DOUBLE), 0) AS RevenueShare,
       InventoryValue * 100 / nullif(CAST(sum(CAST(InventoryValue AS DECIMAL(38,9))) OVER () AS DOUBLE), 0) AS InventoryShare,
       CAST(row_number() OVER (ORDER BY Revenue DESC, VelocitySegment) AS INTEGER) AS RevenueRank
FROM a"""

SKU_HEALTH_SCORECARD_SQL = _with(*_INV, _GMROI_CTE) + r"""
SELECT s.ProductId, CAST(s.UnsoldMonths AS INTEGER) AS UnsoldMonths, s.UnsoldMonths > 3 AS DeadStock, g.GMROI,
       """ + _CLASS_CASE + r""" AS ROI_Category, s.TotalSalesQty / 12.0 AS SalesVelocity,
       """ + _VELOCITY_CASE.replace("TotalSalesQty", "s.TotalSalesQty") + r""" AS VelocitySegment,
       s.AvgInventoryValue
FROM sku_stats s JOIN gmroi g USING (ProductId)"""

INVENTORY_TOP_SHARE_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE, _LORENZ) + r"""
SELECT (1 - min(CASE WHEN RankShare >= 0.8 THEN CumValueShare END)) * 100 AS TopSharePct FROM lorenz"""

INVENTORY_VOLATILITY_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE) + r""",
t AS (SELECT month_startdate, CAST(sum(CAST(AvgInventoryValue AS DECIMAL(38,9))) AS DOUBLE) AS v FROM valuation GROUP BY month_startdate),
w AS (SELECT month_startdate, v, stddev_samp(v) OVER k AS sd, count(*) OVER k AS c
      FROM t WINDOW k AS (ORDER BY month_startdate ROWS 2 PRECEDING))
SELECT month_startdate, v AS AvgInventoryValue, sd AS RollingStd, sd / nullif(v, 0) AS CV FROM w WHERE c = 3"""

_VENDOR_RANKED = r"""
n AS (SELECT count(DISTINCT VendorName) // 5 AS n FROM product_summary)"""

VENDOR_SALES_CONCENTRATION_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE, _VENDOR_RANKED) + r"""
SELECT CAST((SELECT n FROM n) AS BIGINT) AS TopVendorCount,
       coalesce(round_even(CAST(sum(CAST(SalesSharePct AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100, 0.0) AS TopSharePct
FROM (SELECT SalesSharePct, row_number() OVER (ORDER BY SalesSharePct DESC NULLS LAST, VendorNumber, VendorName)
      AS r FROM vendor_summary) WHERE r <= (SELECT n FROM n)"""

VENDOR_PROFIT_PARETO_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE, _VENDOR_RANKED) + r"""
SELECT CAST(r AS INTEGER) AS Rank, VendorNumber, VendorName, ProfitSharePct, c AS CumProfitSharePct
FROM (SELECT *, row_number() OVER w AS r, CAST(sum(CAST(ProfitSharePct AS DECIMAL(38,9))) OVER (w ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS c
      FROM vendor_summary WINDOW w AS (ORDER BY ProfitSharePct DESC NULLS LAST, VendorNumber, VendorName))
WHERE r <= (SELECT n FROM n)"""

PROCUREMENT_DEPENDENCY_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE) + r""",
top AS (
  SELECT CAST(r AS INTEGER) AS Rank, VendorNumber, VendorName, PurchaseSharePct
  FROM (SELECT *, row_number() OVER (ORDER BY PurchaseSharePct DESC NULLS LAST, VendorNumber, VendorName) AS r
        FROM vendor_summary) WHERE r <= 10)
SELECT * FROM top
UNION ALL
SELECT CAST(count(*) + 1 AS INTEGER), CAST(NULL AS BIGINT), 'Other Vendors', 100 - CAST(sum(CAST(PurchaseSharePct AS DECIMAL(38,9))) AS DOUBLE) FROM top"""

VENDOR_EXPANSION_TARGETS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE) + r"""
SELECT VendorNumber, VendorName, TotalPurchaseDollars, GrossProfitMargin, SellThroughRatio
FROM vendor_summary
WHERE CAST(TotalPurchaseDollars AS DOUBLE)
        <= (SELECT quantile_cont(CAST(TotalPurchaseDollars AS DOUBLE), 0.5) FROM vendor_summary)
  AND GrossProfitMargin >= 30 AND SellThroughRatio >= 0.75"""

_COHORTS = r"""
q AS (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.25) AS p25,
             quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.75) AS p75 FROM vendor_summary),
members AS (
  SELECT VendorNumber, VendorName, GrossProfitMargin, 'High' AS Cohort FROM vendor_summary, q
  WHERE CAST(TotalSalesDollars AS DOUBLE) >= p75
  UNION ALL
  SELECT VendorNumber, VendorName, GrossProfitMargin, 'Low' FROM vendor_summary, q
  WHERE CAST(TotalSalesDollars AS DOUBLE) <= p25)"""

VENDOR_SALES_COHORTS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE, _COHORTS) + r"""
SELECT l.Cohort, CAST(coalesce(a.c, 0) AS BIGINT) AS VendorCount, a.m AS MedianMargin
FROM (VALUES ('High'), ('Low')) l(Cohort)
LEFT JOIN (SELECT Cohort, count(*) AS c, quantile_cont(GrossProfitMargin, 0.5) AS m FROM members GROUP BY Cohort) a
USING (Cohort)"""

TOP_PRODUCTS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r"""
SELECT CAST(r AS INTEGER) AS Rank, Description, TotalSalesDollars
FROM (SELECT Description, CAST(sum(TotalSalesDollars) AS DECIMAL(20,2)) AS TotalSalesDollars,
             row_number() OVER (ORDER BY sum(TotalSalesDollars) DESC, Description) AS r
      FROM pack_summary GROUP BY Description) WHERE r <= 20"""

_SIZE_CASE = r"""CASE WHEN Volume_ml > 2000 THEN 'Bulk' WHEN Volume_ml > 750 THEN 'Large'
                 WHEN Volume_ml > 375 THEN 'Standard' WHEN Volume_ml > 0 THEN 'Small' END"""

PACK_SIZE_PERFORMANCE_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r"""
SELECT l.s AS SizeSegment, CAST(l.o AS INTEGER) AS SegmentOrder, CAST(coalesce(a.c, 0) AS BIGINT) AS PackCount,
       coalesce(a.ss, 0.0) AS SalesShare, coalesce(a.ps, 0.0) AS PurchaseShare, coalesce(a.pr, 0.0) AS ProfitShare,
       a.m AS SegmentMargin, (SELECT (CAST(sum(CAST(GrossProfitMargin AS DECIMAL(38,9))) AS DOUBLE) / count(GrossProfitMargin)) FROM pack_summary) AS MeanPackMargin
FROM (VALUES ('Small', 1), ('Standard', 2), ('Large', 3), ('Bulk', 4)) l(s, o)
LEFT JOIN (SELECT """ + _SIZE_CASE + r""" AS s, count(*) AS c,
                  round_even(CAST(sum(CAST(SalesContribution AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS ss,
                  round_even(CAST(sum(CAST(PurchaseContribution AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS ps,
                  round_even(CAST(sum(CAST(ProfitContribution AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS pr,
                  CAST(sum(GrossProfit) AS DOUBLE) * 100 / nullif(CAST(sum(TotalSalesDollars) AS DOUBLE), 0) AS m
           FROM pack_summary GROUP BY 1) a USING (s)"""

PACK_UNIT_PRICES_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r"""
SELECT Description, Volume_ml, AvgSalesPrice / nullif(CAST(Volume_ml AS DOUBLE), 0) AS SalesPrice_perml,
       (AvgSalesPrice - AvgPurchasePrice) * 100 / nullif(AvgPurchasePrice, 0) AS Markup_perc
FROM pack_summary"""

PRICING_ACTIONS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r""",
u AS (SELECT Description, Volume_ml, SellThroughRatio,
             (AvgSalesPrice - AvgPurchasePrice) * 100 / nullif(AvgPurchasePrice, 0) AS Markup_perc,
             SalesContribution FROM pack_summary),
a AS (SELECT *, CASE WHEN SellThroughRatio IS NULL OR Markup_perc IS NULL THEN 'Unknown'
                     WHEN SellThroughRatio >= 0.8 AND Markup_perc < 50 THEN 'Increase Price'
                     WHEN SellThroughRatio >= 0.8 THEN 'Maintain Price'
                     WHEN Markup_perc >= 50 THEN 'Reduce Price' ELSE 'Investigate' END AS PricingAction FROM u)
SELECT Description, Volume_ml, SellThroughRatio, Markup_perc, PricingAction FROM a"""

PRICING_ACTION_SUMMARY_SQL = PRICING_ACTIONS_SQL.replace(
    "SELECT Description, Volume_ml, SellThroughRatio, Markup_perc, PricingAction FROM a",
    "SELECT PricingAction, CAST(count(*) AS BIGINT) AS PackCount, CAST(sum(CAST(SalesContribution AS DECIMAL(38,9))) AS DOUBLE) AS RevenueShare "
    "FROM a GROUP BY PricingAction")

REGULAR_PRICE_PACKS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r"""
SELECT Description, Volume_ml, AvgPurchasePrice, AvgSalesPrice FROM pack_summary
WHERE AvgPurchasePrice < (SELECT quantile_cont(CAST(PurchasePrice AS DOUBLE), 0.95) FROM product_summary)"""

NEGOTIATION_SUMMARY_SQL = NEGOTIATION_ACTIONS_SQL.replace(
    "SELECT VendorName, Weighted_CostGap, Weighted_MarginGap,\n       CASE",
    "SELECT NegotiationAction, CAST(count(*) AS BIGINT) AS VendorCount, CAST(sum(CAST(SalesContribution AS DECIMAL(38,9))) AS DOUBLE) AS RevenueShare "
    "FROM (SELECT SalesContribution,\n       CASE").replace(
    "END AS NegotiationAction\nFROM weighted", "END AS NegotiationAction\nFROM weighted) GROUP BY NegotiationAction")

PRICE_BY_SIZE_CLASS_SQL = _with(_SUMMARY_CTE) + r"""
SELECT l.s AS SizeSegment, a.ap AS AvgActualPrice, a.pp AS AvgPurchasePrice, a.sp AS AvgSalesPrice
FROM (VALUES ('Regular (<5L)', 1), ('Bulk (>5L)', 2)) l(s, o)
LEFT JOIN (SELECT CASE WHEN Volume_ml > 5000 THEN 'Bulk (>5L)' WHEN Volume_ml > 0 THEN 'Regular (<5L)' END AS s,
                  round_even((CAST(sum(ActualPrice) AS DOUBLE) / count(ActualPrice)) * 100, 0) / 100 AS ap,
                  round_even((CAST(sum(PurchasePrice) AS DOUBLE) / count(PurchasePrice)) * 100, 0) / 100 AS pp,
                  round_even((CAST(sum(SalesPrice) AS DOUBLE) / count(SalesPrice)) * 100, 0) / 100 AS sp
           FROM product_summary GROUP BY 1) a USING (s)"""

PREMIUM_PRODUCT_SQL = _with(_SUMMARY_CTE) + r"""
SELECT ProductId, Description, VendorName, Volume_ml, ActualPrice, PurchasePrice, SalesPrice, TotalQuantitySold,
       TotalSalesDollars
FROM product_summary ORDER BY PurchasePrice DESC, ProductId, ActualPrice LIMIT 1"""

VENDOR_ASSORTMENT_SHARE_SQL = _with(_SUMMARY_CTE) + r"""
SELECT VendorName, SkuRows, SharePct, CAST(r AS INTEGER) AS Rank
FROM (SELECT VendorName, CAST(count(*) AS BIGINT) AS SkuRows,
             count(*) * 100.0 / sum(count(*)) OVER () AS SharePct,
             row_number() OVER (ORDER BY count(*) DESC, VendorName) AS r
      FROM product_summary WHERE VendorName IS NOT NULL GROUP BY VendorName)
WHERE r <= (SELECT count(DISTINCT VendorName) // 5 FROM product_summary)"""


_PRIORITY_CTE = r"""
priority AS (
  WITH v AS (
    SELECT VendorNumber, VendorName, CAST(TotalSalesDollars AS DOUBLE) AS s, GrossProfitMargin AS g,
           SellThroughRatio AS t,
           CAST(TotalQuantityPurchased + BeginningInv - TotalQuantitySold AS DOUBLE) * MedianPurchasePrice AS u
    FROM vendor_summary),
  mm AS (SELECT min(s) AS s0, max(s) AS s1, min(g) AS g0, max(g) AS g1, min(t) AS t0, max(t) AS t1,
                min(u) AS u0, max(u) AS u1 FROM v),
  scored AS (
    SELECT VendorNumber, VendorName,
           0.3 * ((s - s0) / nullif(s1 - s0, 0)) + 0.3 * ((g - g0) / nullif(g1 - g0, 0))
           + 0.2 * ((t - t0) / nullif(t1 - t0, 0)) + 0.2 * (1 - (u - u0) / nullif(u1 - u0, 0)) AS VEI
    FROM v, mm),
  e AS (SELECT quantile_cont(VEI, 0.3) AS e30, quantile_cont(VEI, 0.7) AS e70 FROM scored)
  SELECT VendorNumber, VendorName,
         CASE WHEN VEI IS NULL THEN NULL WHEN VEI <= e30 THEN 'At-Risk' WHEN VEI <= e70 THEN 'Optimize'
              ELSE 'Strategic' END AS PrioritySegment
  FROM scored, e)"""

VENDOR_SEGMENT_SHARES_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE, _PRIORITY_CTE) + r"""
SELECT l.p AS PrioritySegment, CAST(l.o AS INTEGER) AS SegmentOrder, CAST(coalesce(a.c, 0) AS BIGINT) AS VendorCount,
       coalesce(a.ss, 0.0) AS SalesShare, coalesce(a.ps, 0.0) AS PurchaseShare, coalesce(a.pr, 0.0) AS ProfitShare
FROM (VALUES ('At-Risk', 1), ('Optimize', 2), ('Strategic', 3)) l(p, o)
LEFT JOIN (SELECT PrioritySegment AS p, count(*) AS c, CAST(sum(CAST(SalesSharePct AS DECIMAL(38,9))) AS DOUBLE) AS ss, CAST(sum(CAST(PurchaseSharePct AS DECIMAL(38,9))) AS DOUBLE) AS ps,
                  CAST(sum(CAST(ProfitSharePct AS DECIMAL(38,9))) AS DOUBLE) AS pr
           FROM priority JOIN vendor_summary USING (VendorNumber, VendorName) GROUP BY 1) a USING (p)"""

_RANKED_NAMES_CTE = r"""
ranked_names AS (
  WITH names AS (
    SELECT Description, sum(TotalQuantitySold) AS q, CAST(sum(CAST(SalesContribution AS DECIMAL(38,9))) AS DOUBLE) AS sc,
           CAST(sum(CAST(PurchaseContribution AS DECIMAL(38,9))) AS DOUBLE) AS pc, CAST(sum(CAST(ProfitContribution AS DECIMAL(38,9))) AS DOUBLE) AS prc
    FROM pack_summary GROUP BY Description)
  SELECT *, CAST(row_number() OVER (ORDER BY q DESC, Description) AS DOUBLE) * 100 / count(*) OVER () AS PercRank
  FROM names)"""

VOLUME_BUCKET_SHARES_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE, _RANKED_NAMES_CTE) + r"""
SELECT l.b AS ProductBucket, CAST(l.o AS INTEGER) AS BucketOrder, CAST(coalesce(a.c, 0) AS BIGINT) AS NameCount,
       coalesce(a.rs, 0.0) AS RevenueShare, coalesce(a.ps, 0.0) AS ProcurementShare,
       coalesce(a.pr, 0.0) AS ProfitShare
FROM (VALUES ('Top 5%', 1), ('5-10%', 2), ('10-20%', 3), ('20-50%', 4), ('Bottom 50%', 5)) l(b, o)
LEFT JOIN (SELECT CASE WHEN PercRank > 0 AND PercRank <= 5 THEN 'Top 5%' WHEN PercRank > 5 AND PercRank <= 10
                       THEN '5-10%' WHEN PercRank > 10 AND PercRank <= 20 THEN '10-20%'
                       WHEN PercRank > 20 AND PercRank <= 50 THEN '20-50%'
                       WHEN PercRank > 50 AND PercRank <= 100 THEN 'Bottom 50%' END AS b,
                  count(*) AS c, round_even(CAST(sum(CAST(sc AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS rs, round_even(CAST(sum(CAST(pc AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS ps,
                  round_even(CAST(sum(CAST(prc AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS pr
           FROM ranked_names GROUP BY 1) a USING (b)"""


_TREND_CTE = "trend AS (" + MONTHLY_INVENTORY_TREND_SQL.split(_VALUATION_CTE + "\n", 1)[1] + ")"

MONTHLY_TREND_LONG_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE, _VALUATION_CTE, _TREND_CTE) + "\nUNION ALL\n".join(
    f"SELECT month_startdate, MonthName, '{m}' AS Metric, CAST({m} AS DOUBLE) AS Value FROM trend"
    for m in ["TotalPurchaseQty", "TotalSalesQty", "TotalRevenue", "AvgInventoryValue", "InventoryTurnover",
              "DOI", "StockToSales", "InactiveInvPct"])

_ALLOCATION_CTE = "allocation AS (WITH " + PROCUREMENT_ALLOCATION_SQL.split(_PACK_CTE + "\n,", 1)[1] + ")"

ALLOCATION_CLASS_SHARES_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE, _ALLOCATION_CTE) + r"""
SELECT l.s AS AllocationSegment, CAST(l.o AS INTEGER) AS SegmentOrder, CAST(coalesce(a.c, 0) AS BIGINT) AS PackCount,
       coalesce(a.ps, 0.0) AS ProcurementShare
FROM (VALUES ('Deprioritize', 1), ('Maintain', 2), ('Increase', 3)) l(s, o)
LEFT JOIN (SELECT AllocationSegment AS s, count(*) AS c, round_even(CAST(sum(CAST(PurchaseContribution AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS ps
           FROM allocation JOIN pack_summary USING (Description, Volume_ml) GROUP BY 1) a USING (s)"""

TOP_ALLOCATION_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE, _ALLOCATION_CTE) + r"""
SELECT CAST(row_number() OVER (ORDER BY AllocationScore DESC, Description, Volume_ml) AS INTEGER) AS Rank,
       Description, Volume_ml, AllocationScore
FROM allocation WHERE AllocationScore IS NOT NULL
ORDER BY AllocationScore DESC, Description, Volume_ml LIMIT 5"""

_PACK_BANDS_CTE = "pack_bands AS (WITH " + PACK_PRICE_BANDS_SQL.split(_PACK_CTE + "\n,", 1)[1] + ")"

PRICE_BAND_PERFORMANCE_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE, _PACK_BANDS_CTE) + r"""
SELECT l.s AS PriceSegment, CAST(l.o AS INTEGER) AS BandOrder, CAST(coalesce(a.c, 0) AS BIGINT) AS PackCount,
       coalesce(a.rs, 0.0) AS RevenueShare, coalesce(a.ps, 0.0) AS ProcurementShare,
       coalesce(a.pr, 0.0) AS ProfitShare, a.m AS BandMargin
FROM (VALUES ('Budget', 1), ('Mid-range', 2), ('Premium', 3), ('Luxury', 4)) l(s, o)
LEFT JOIN (SELECT PriceSegment AS s, count(*) AS c, round_even(CAST(sum(CAST(SalesContribution AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS rs,
                  round_even(CAST(sum(CAST(PurchaseContribution AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS ps,
                  round_even(CAST(sum(CAST(ProfitContribution AS DECIMAL(38,9))) AS DOUBLE) * 100, 0) / 100 AS pr,
                  CAST(sum(GrossProfit) AS DOUBLE) * 100 / nullif(CAST(sum(TotalSalesDollars) AS DOUBLE), 0) AS m
           FROM pack_bands JOIN pack_summary USING (Description, Volume_ml) GROUP BY 1) a USING (s)"""

MARKUP_BY_PACK_SIZE_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r"""
SELECT l.s AS SizeSegment, CAST(l.o AS INTEGER) AS SegmentOrder, a.m AS MarkupPct
FROM (VALUES ('Small', 1), ('Standard', 2), ('Large', 3), ('Bulk', 4)) l(s, o)
LEFT JOIN (SELECT """ + _SIZE_CASE + r""" AS s,
                  round_even((CAST(sum(CAST(AvgSalesPrice AS DECIMAL(38,9))) AS DOUBLE) - CAST(sum(CAST(AvgPurchasePrice AS DECIMAL(38,9))) AS DOUBLE)) / nullif(CAST(sum(CAST(AvgPurchasePrice AS DECIMAL(38,9))) AS DOUBLE), 0)
                             * 100 * 10, 0) / 10 AS m
           FROM pack_summary GROUP BY 1) a USING (s)
UNION ALL
SELECT 'All', 5, round_even((CAST(sum(CAST((AvgSalesPrice - AvgPurchasePrice) * 100 / nullif(AvgPurchasePrice, 0) AS DECIMAL(38,9))) AS DOUBLE) / count((AvgSalesPrice - AvgPurchasePrice) * 100 / nullif(AvgPurchasePrice, 0))) * 10, 0) / 10
FROM pack_summary"""

DERIVED_TABLES_REFRESH_SQL = _with(_SUMMARY_CTE, _LEDGER_CTE) + r"""
SELECT 'product_summary' AS table_name, CAST(count(*) AS BIGINT) AS rows_written FROM product_summary
UNION ALL
SELECT 'product_monthly_inventory', CAST(count(*) AS BIGINT) FROM ledger"""

_MEASURE_CTE = r"""
measures AS (
  SELECT s.*, o.OpeningStock,
         round_even(CAST(s.TotalQuantitySold AS DOUBLE)
           / nullif(CAST(s.TotalQuantityPurchased + o.OpeningStock AS DOUBLE), 0) * 100, 0) / 100 AS SellThroughRatio
  FROM product_summary s LEFT JOIN opening o USING (ProductId))"""

_MEASURE_NAMES = ["Volume_ml", "ActualPrice", "PurchasePrice", "TotalQuantityPurchased", "TotalPurchaseDollars",
                  "SalesPrice", "TotalQuantitySold", "TotalSalesDollars", "GrossProfit", "GrossProfitMargin",
                  "OpeningStock", "SellThroughRatio"]

MEASURE_SUMMARY_STATS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _MEASURE_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, CAST(count(x) AS BIGINT) AS n, (CAST(sum(CAST(x AS DECIMAL(38,9))) AS DOUBLE) / count(x)) AS mean, "
    f"CASE WHEN count(x) >= 2 THEN stddev_samp(x) END AS std, min(x) AS min, quantile_cont(x, 0.25) AS p25, "
    f"quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max "
    f"FROM (SELECT CAST({m} AS DOUBLE) AS x FROM measures)" for m in _MEASURE_NAMES)

CORRELATION_PAIRS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS grain, '{x}' AS x, '{y}' AS y, "
    f"CAST(count(*) FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL) AS BIGINT) AS n, "
    f"CASE WHEN regr_sxx(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) > 0 "
    f"AND regr_syy(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)) > 0 "
    f"THEN greatest(least(corr(CAST({y} AS DOUBLE), CAST({x} AS DOUBLE)), 1.0), -1.0) END AS corr FROM {t}"
    for g, t, x, y in [("sku", "product_summary", "TotalQuantitySold", "GrossProfit"),
                       ("sku", "product_summary", "TotalQuantitySold", "SalesPrice"),
                       ("sku", "product_summary", "TotalQuantitySold", "TotalQuantityPurchased"),
                       ("sku", "product_summary", "PurchasePrice", "GrossProfitMargin"),
                       ("vendor", "vendor_summary", "TotalSalesDollars", "GrossProfitMargin")])


PRODUCT_SCALING_TARGETS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE) + r""",
q AS (SELECT quantile_cont(CAST(TotalSalesDollars AS DOUBLE), 0.25) AS s25,
             quantile_cont(GrossProfitMargin, 0.75) AS m75, quantile_cont(SellThroughRatio, 0.75) AS t75
      FROM pack_summary),
hits AS (SELECT Description, Volume_ml, TotalSalesDollars, GrossProfitMargin, SellThroughRatio
         FROM pack_summary, q
         WHERE CAST(TotalSalesDollars AS DOUBLE) <= s25 AND GrossProfitMargin >= m75 AND SellThroughRatio >= t75)
SELECT *, CAST(count(*) OVER () AS BIGINT) AS TargetCount FROM hits"""

VENDOR_SCORECARD_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _VENDOR_CTE, _COHORTS, _SKU_BAND_CTE, _BENCHMARK_CTE,
                             _GAPS_CTE, _WEIGHTED_CTE) + r""",
scored AS (WITH """ + VENDOR_PRIORITY_SQL.split(_VENDOR_CTE + "\n,", 1)[1].replace("\nSELECT VendorNumber, VendorName, UnsoldValue, VEI,", "\nSELECT VendorNumber, VendorName, VEI,", 1) + r"""),
neg AS (
  SELECT VendorName,
         CASE WHEN Weighted_CostGap IS NULL OR Weighted_MarginGap IS NULL THEN 'Unknown'
              WHEN Weighted_CostGap > 0 AND Weighted_MarginGap < 0 THEN 'Immediate Negotiation'
              WHEN Weighted_CostGap > 0 THEN 'Negotiation Opportunity'
              WHEN Weighted_MarginGap < 0 THEN 'No Negotiation (Fix Pricing)'
              ELSE 'No Negotiation (Strategic Vendor)' END AS NegotiationAction
  FROM weighted),
coh AS (SELECT VendorNumber, VendorName, CASE WHEN count(*) > 1 THEN 'Both' ELSE min(Cohort) END AS SalesCohort
        FROM members GROUP BY VendorNumber, VendorName),
med AS (SELECT quantile_cont(CAST(TotalPurchaseDollars AS DOUBLE), 0.5) AS m FROM vendor_summary)
SELECT v.VendorNumber, v.VendorName, v.TotalSalesDollars, v.GrossProfitMargin, v.SellThroughRatio, v.SalesSharePct,
       p.VEI, p.PrioritySegment, n.NegotiationAction,
       coalesce(CAST(v.TotalPurchaseDollars AS DOUBLE) <= med.m AND v.GrossProfitMargin >= 30
                AND v.SellThroughRatio >= 0.75, false) AS ExpansionTarget,
       c.SalesCohort
FROM vendor_summary v CROSS JOIN med
LEFT JOIN scored p ON p.VendorNumber = v.VendorNumber AND p.VendorName = v.VendorName
LEFT JOIN neg n ON n.VendorName = v.VendorName
LEFT JOIN coh c ON c.VendorNumber = v.VendorNumber AND c.VendorName = v.VendorName"""

CORRELATION_MATRIX_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _MEASURE_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS measure_a, '{b}' AS measure_b, "
    f"CAST(count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS BIGINT) AS n, "
    f"CASE WHEN regr_sxx(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 "
    f"AND regr_syy(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)) > 0 "
    f"THEN greatest(least(corr(CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)), 1.0), -1.0) END AS corr FROM measures"
    for i, a in enumerate(_MEASURE_NAMES) for b in _MEASURE_NAMES[i + 1:])

MEASURE_HISTOGRAMS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _MEASURE_CTE) + r""",
long AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, {k} AS k, CAST({m} AS DOUBLE) AS x FROM measures WHERE {m} IS NOT NULL"
    for m, k in [("Volume_ml", 30), ("SellThroughRatio", 30), ("TotalSalesDollars", 50),
                 ("TotalPurchaseDollars", 50)]) + r"""),
st AS (SELECT measure, k, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / k AS w FROM long GROUP BY measure, k),
binned AS (SELECT l.measure, CASE WHEN w = 0 THEN 1 ELSE least(CAST(floor((x - lo) / w) AS BIGINT) + 1, st.k) END AS bin
           FROM long l JOIN st USING (measure)),
c AS (SELECT measure, bin, count(*) AS cnt FROM binned GROUP BY measure, bin),
grid AS (SELECT measure, lo, w, CAST(b AS BIGINT) AS bin FROM st, range(1, k + 1) t(b))
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, g.lo + (g.bin - 1) * g.w AS bin_lo, g.lo + g.bin * g.w AS bin_hi,
       CAST(coalesce(c.cnt, 0) AS BIGINT) AS count
FROM grid g LEFT JOIN c USING (measure, bin)"""


BOX_PLOT_STATS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE, _PACK_BANDS_CTE) + r""",
orders AS (
  SELECT CAST(sum(Dollars) AS DOUBLE) / nullif(CAST(sum(Quantity) AS DOUBLE), 0) AS uc,
         CASE WHEN sum(Quantity) > 20000 THEN 'Bulk' WHEN sum(Quantity) > 5000 THEN 'Large'
              WHEN sum(Quantity) > 500 THEN 'Medium' WHEN sum(Quantity) > 50 THEN 'Small'
              WHEN sum(Quantity) > 0 THEN 'Very Small' END AS OrderSize
  FROM purchases GROUP BY PONumber),
series AS (
  SELECT 'Volume_ml' AS measure, 'all' AS group_name, CAST(Volume_ml AS DOUBLE) AS value FROM product_summary
  UNION ALL SELECT 'GrossProfit', 'all', CAST(GrossProfit AS DOUBLE) FROM product_summary
  UNION ALL SELECT 'GrossProfitMargin', 'all', GrossProfitMargin FROM product_summary
  UNION ALL SELECT 'Markup_perc', b.PriceSegment,
                   (p.AvgSalesPrice - p.AvgPurchasePrice) * 100 / nullif(p.AvgPurchasePrice, 0)
            FROM pack_bands b JOIN pack_summary p USING (Description, Volume_ml)
  UNION ALL SELECT 'UnitCost', OrderSize, uc FROM orders WHERE OrderSize IS NOT NULL),
vals AS (SELECT * FROM series WHERE value IS NOT NULL AND group_name IS NOT NULL),
q AS (SELECT measure, group_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM vals GROUP BY measure, group_name),
lim AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT measure, group_name, CAST(count(*) AS BIGINT) AS n, any_value(q1) AS q1, any_value(median) AS median,
       any_value(q3) AS q3, min(CASE WHEN value >= lo THEN value END) AS lower_whisker,
       max(CASE WHEN value <= hi THEN value END) AS upper_whisker,
       CAST(count(*) FILTER (WHERE value < lo OR value > hi) AS BIGINT) AS outliers
FROM vals JOIN lim USING (measure, group_name) GROUP BY measure, group_name"""

_PROFILED = {
    "begin_inventory": ["InventoryId", "Store", "City", "ProductId", "Description", "Size", "onHand", "Price",
                        "startDate"],
    "end_inventory": ["InventoryId", "Store", "City", "ProductId", "Description", "Size", "onHand", "Price",
                      "endDate"],
    "purchase_prices": ["ProductId", "Description", "Price", "Size", "Volume", "Classification", "PurchasePrice",
                        "VendorNumber", "VendorName"],
    "vendor_invoice": ["VendorNumber", "VendorName", "InvoiceDate", "PONumber", "PODate", "PayDate", "Quantity",
                       "Dollars", "Freight", "Approval"],
    "purchases": ["InventoryId", "Store", "ProductId", "Description", "Size", "VendorNumber", "VendorName",
                  "PONumber", "PODate", "ReceivingDate", "InvoiceDate", "PayDate", "PurchasePrice", "Quantity",
                  "Dollars", "Classification"],
    "store_sales": ["InventoryId", "Store", "ProductId", "Description", "Size", "SalesQuantity", "SalesDollars",
                    "SalesPrice", "SalesDate", "Volume", "Classification", "ExciseTax", "VendorNo", "VendorName"],
}

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"replace(replace(lower(any_value(typeof({c}))), 'varchar', 'string'), 'integer', 'int') AS data_type, "
    f"CAST(count(*) AS BIGINT) AS row_count, CAST(count({c}) AS BIGINT) AS non_null_count, "
    f"CAST(count(*) - count({c}) AS BIGINT) AS null_count FROM {t}"
    for t, cols in _PROFILED.items() for c in cols)


_LANDING_TYPES = {
    "store_sales": [("InventoryId", "s"), ("Store", "BIGINT"), ("ProductId", "BIGINT"), ("Description", "s"),
                    ("Size", "s"), ("SalesQuantity", "INTEGER"), ("SalesDollars", "d"), ("SalesPrice", "d"),
                    ("SalesDate", "date"), ("Volume", "INTEGER"), ("Classification", "INTEGER"),
                    ("ExciseTax", "d"), ("VendorNo", "BIGINT"), ("VendorName", "s")],
    "purchases": [("InventoryId", "s"), ("Store", "BIGINT"), ("ProductId", "BIGINT"), ("Description", "s"),
                  ("Size", "s"), ("VendorNumber", "BIGINT"), ("VendorName", "s"), ("PONumber", "BIGINT"),
                  ("PODate", "date"), ("ReceivingDate", "date"), ("InvoiceDate", "date"), ("PayDate", "date"),
                  ("PurchasePrice", "d"), ("Quantity", "INTEGER"), ("Dollars", "d"), ("Classification", "INTEGER")],
}


def _landing_parse_sql(file_name: str, table: str) -> str:
    fields = []
    for i, (name, kind) in enumerate(_LANDING_TYPES[table], start=1):
        raw = f"trim(f[{i}], ' ')"
        quoted = f"(starts_with({raw}, '\"') AND ends_with({raw}, '\"') AND length({raw}) >= 2)"
        text = f"trim(CASE WHEN {quoted} THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') ELSE {raw} END, ' ')"
        clean = f"(CASE WHEN {text} = '' OR (NOT {quoted} AND {text} IN ('NULL', '\\N')) THEN NULL ELSE {text} END)"
        if kind == "s":
            expr = clean
        elif kind == "d":
            expr = f"TRY_CAST(round(TRY_CAST({clean} AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))"
        elif kind == "date":
            expr = (f"CASE WHEN regexp_full_match({clean}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
                    f"THEN CAST(try_strptime({clean}, '%Y-%m-%d') AS DATE) END")
        else:
            expr = f"TRY_CAST(round(TRY_CAST({clean} AS DECIMAL(38,10)), 0) AS {kind})"
        fields.append(f"{expr} AS {name}")
    return (f"SELECT batch, line_no, {', '.join(fields)} FROM ("
            f"SELECT DISTINCT batch, line_no, regexp_extract_all(regexp_replace(line, '\\r$', ''), "
            f"'(?:^|,)( *\"(?:[^\"]|\"\")*\" *|[^,]*)', 1) AS f "
            f"FROM csv_landing WHERE file_name = '{file_name}' AND line_no > 1)")


LANDING_SALES_PARSE_SQL = _landing_parse_sql("sales.csv", "store_sales")
LANDING_PURCHASES_PARSE_SQL = _landing_parse_sql("purchases.csv", "purchases")


_KPIS_CTE = "kpis AS (" + PORTFOLIO_KPIS_SQL.split(_OPENING_CTE + "\n", 1)[1] + ")"


def _magnitude(v: str, currency: str) -> str:
    scaled = (f"CASE WHEN abs({v}) >= 1e6 THEN round_even({v} / 1e6 * 100, 0) / 100 "
              f"WHEN abs({v}) >= 1e3 THEN round_even({v} / 1e3 * 100, 0) / 100 ELSE round_even({v} * 100, 0) / 100 END")
    suffix = f"CASE WHEN abs({v}) >= 1e6 THEN 'M' WHEN abs({v}) >= 1e3 THEN 'K' ELSE '' END"
    return f"'{currency}' || CAST({scaled} AS VARCHAR) || {suffix}"


def _percent(v: str, places: int) -> str:
    return f"printf('% .{places}f', round_even({v} * {10 ** places}, 0) / {10 ** places}) || ' %'"


_KPI_ROWS = [
    ("Total Vendors", "TotalVendors", "count"), ("Total Products", "TotalProducts", "count"),
    ("Total Revenue", "TotalRevenue", "money"), ("Total Purchase Cost", "TotalPurchaseCost", "money"),
    ("Total Gross Profit", "TotalGrossProfit", "money"), ("Average Profit Margin", "AvgProfitMarginPct", "pct2"),
    ("Total Units Sold", "TotalUnitsSold", "units"), ("Total Units Purchased", "TotalUnitsPurchased", "units"),
    ("Sell Through Rate", "SellThroughPct", "pct1"),
]


def _kpi_label(column: str, kind: str) -> str:
    v = f"CAST({column} AS DOUBLE)"
    return {"count": f"CAST({column} AS VARCHAR)", "money": _magnitude(v, "$"), "units": _magnitude(v, ""),
            "pct2": _percent(v, 2), "pct1": _percent(v, 1)}[kind]


KPI_REPORT_LABELS_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _KPIS_CTE) + "\nUNION ALL\n".join(
    f"SELECT '{metric}' AS Metric, CAST({i} AS INTEGER) AS MetricOrder, CAST({column} AS DOUBLE) AS Value, "
    f"{_kpi_label(column, kind)} AS Label FROM kpis"
    for i, (metric, column, kind) in enumerate(_KPI_ROWS, start=1))

LANDING_CSV_LOAD_SQL = r"""
SELECT b.batch, f.table_name, CAST(coalesce(c.n, 0) AS BIGINT) AS rows_loaded,
       CASE WHEN coalesce(c.n, 0) > 0 THEN 'loaded' ELSE 'failed' END AS status
FROM (SELECT DISTINCT batch FROM csv_landing) b
CROSS JOIN (VALUES ('sales.csv', 'sales'), ('purchases.csv', 'purchases'), ('begin_inventory.csv', 'begin_inventory'),
                   ('end_inventory.csv', 'end_inventory'), ('purchase_prices.csv', 'purchase_prices'),
                   ('vendor_invoice.csv', 'vendor_invoice')) f(file_name, table_name)
LEFT JOIN (SELECT batch, file_name, count(DISTINCT line_no) AS n FROM csv_landing WHERE line_no > 1
           GROUP BY batch, file_name) c
  ON c.batch = b.batch AND c.file_name = f.file_name"""


KERNEL_DENSITY_SQL = _with(_SUMMARY_CTE, _OPENING_CTE, _PACK_CTE, _VENDOR_CTE, _COHORTS) + r""",
regular AS (
  SELECT AvgPurchasePrice, AvgSalesPrice FROM pack_summary
  WHERE AvgPurchasePrice < (SELECT quantile_cont(CAST(PurchasePrice AS DOUBLE), 0.95) FROM product_summary)),
series AS (
  SELECT 'AvgPurchasePrice' AS measure, 'all' AS group_name, AvgPurchasePrice AS v FROM regular
  UNION ALL SELECT 'AvgSalesPrice', 'all', AvgSalesPrice FROM regular
  UNION ALL SELECT 'GrossProfitMargin', Cohort, GrossProfitMargin FROM members),
vals AS (SELECT * FROM series WHERE v IS NOT NULL),
st AS (
  SELECT measure, group_name, count(*) AS n, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx,
         stddev_samp(v) * pow(CAST(count(*) AS DOUBLE), -0.2) AS h
  FROM vals GROUP BY measure, group_name HAVING count(*) >= 2 AND stddev_samp(v) > 0),
grid AS (
  SELECT measure, group_name, n, h, CAST(i AS INTEGER) AS i,
         CASE WHEN i = 199 THEN mx + 3 * h
              ELSE (mn - 3 * h) + i * (((mx + 3 * h) - (mn - 3 * h)) / 199) END AS x
  FROM st, range(200) t(i))
SELECT g.measure, g.group_name, g.i, g.x,
       sum(exp(-pow((g.x - v.v) / g.h, 2) / 2)) * (1 / sqrt(2 * pi())) / (g.n * g.h) AS density
FROM grid g JOIN vals v USING (measure, group_name)
GROUP BY g.measure, g.group_name, g.i, g.x, g.n, g.h"""

# Query name -> reference SQL.
LANDED_COST_MARGIN_SQL = _with(_SUMMARY_CTE) + r""",
inv AS (SELECT DISTINCT PONumber, CAST(Freight AS DOUBLE) AS f FROM vendor_invoice),
po AS (SELECT PONumber, CAST(sum(coalesce(Dollars, 0)) AS DOUBLE) AS d FROM purchases GROUP BY PONumber),
u AS (
  SELECT ProductId, sum(CASE WHEN po.d <> 0 THEN coalesce(inv.f, 0) * coalesce(CAST(l.Dollars AS DOUBLE), 0) / po.d ELSE 0 END) AS f,
         sum(l.Quantity) AS q
  FROM purchases l JOIN po USING (PONumber) LEFT JOIN inv USING (PONumber) GROUP BY ProductId),
x AS (SELECT ProductId, CAST(sum(coalesce(ExciseTax, 0)) AS DECIMAL(20,2)) AS tax FROM store_sales WHERE SalesPrice > 0 GROUP BY ProductId),
c AS (
  SELECT s.ProductId, s.TotalSalesDollars, s.GrossProfit, CASE WHEN u.q <> 0 THEN u.f / u.q ELSE 0 END AS FreightPerUnit,
         s.TotalQuantitySold, x.tax AS ExciseTax
  FROM product_summary s JOIN u USING (ProductId) JOIN x USING (ProductId)),
n AS (SELECT *, CAST(GrossProfit AS DOUBLE) - FreightPerUnit * TotalQuantitySold - CAST(ExciseTax AS DOUBLE) AS NetProfit FROM c)
SELECT ProductId, TotalSalesDollars, GrossProfit, FreightPerUnit, FreightPerUnit * TotalQuantitySold AS FreightCost, ExciseTax,
       NetProfit, CASE WHEN TotalSalesDollars <> 0 THEN NetProfit * 100 / CAST(TotalSalesDollars AS DOUBLE) END AS NetMarginPct
FROM n"""

STORE_PERFORMANCE_SQL = r"""
WITH cost AS (SELECT ProductId, coalesce(max(PurchasePrice), 0) AS c FROM purchase_prices GROUP BY ProductId),
r AS (
  SELECT Store, SalesQuantity AS q, SalesDollars AS d, SalesQuantity * c AS cogs, 0 AS o, 0 AS e
  FROM store_sales JOIN cost USING (ProductId) WHERE SalesPrice > 0
  UNION ALL SELECT Store, 0, 0, 0, onHand * c, 0 FROM begin_inventory JOIN cost USING (ProductId)
  UNION ALL SELECT Store, 0, 0, 0, 0, onHand * c FROM end_inventory JOIN cost USING (ProductId)),
s AS (
  SELECT Store, CAST(coalesce(sum(q), 0) AS BIGINT) AS UnitsSold, coalesce(sum(d), 0) AS Revenue, coalesce(sum(cogs), 0) AS COGS,
         coalesce(sum(o), 0) AS OpeningValue, coalesce(sum(e), 0) AS ClosingValue FROM r GROUP BY Store)
SELECT Store, UnitsSold, Revenue, COGS, Revenue - COGS AS GrossProfit,
       CAST(Revenue - COGS AS DOUBLE) * 100 / nullif(CAST(Revenue AS DOUBLE), 0) AS GrossMarginPct, OpeningValue, ClosingValue,
       CAST(COGS AS DOUBLE) / nullif(CAST(OpeningValue + ClosingValue AS DOUBLE) / 2, 0) AS InventoryTurnover,
       CAST(OpeningValue + ClosingValue AS DOUBLE) / 2 * 365 / nullif(CAST(COGS AS DOUBLE), 0) AS DaysOfInventory
FROM s"""

# Every day of every pair, one row each.
STORE_STOCKOUTS_SQL = r"""
WITH m AS (
  SELECT Store, ProductId, ReceivingDate AS day, Quantity AS q FROM purchases WHERE year(ReceivingDate) = 2024
  UNION ALL SELECT Store, ProductId, SalesDate, -SalesQuantity FROM store_sales WHERE year(SalesDate) = 2024
  UNION ALL SELECT Store, ProductId, DATE '2024-01-01', coalesce(onHand, 0) FROM begin_inventory),
net AS (SELECT Store, ProductId, day, sum(q) AS q FROM m GROUP BY ALL),
pair AS (SELECT Store, ProductId, min(day) AS first FROM net GROUP BY ALL),
grid AS (
  SELECT Store, ProductId, first + CAST(i AS INTEGER) AS day FROM pair, range(366) t(i)
  WHERE first + CAST(i AS INTEGER) <= DATE '2024-12-31'),
stock AS (
  SELECT g.Store, g.ProductId, g.day, sum(coalesce(q, 0)) OVER (PARTITION BY g.Store, g.ProductId ORDER BY g.day) AS s
  FROM grid g LEFT JOIN net USING (Store, ProductId, day)),
o AS (
  SELECT *, CASE WHEN s <= 0 THEN day - CAST(row_number() OVER (PARTITION BY Store, ProductId, s <= 0 ORDER BY day) AS INTEGER) END AS run
  FROM stock),
runs AS (SELECT Store, ProductId, run, count(*) AS n FROM o WHERE run IS NOT NULL GROUP BY ALL),
longest AS (SELECT Store, ProductId, max(n) AS n FROM runs GROUP BY ALL)
SELECT o.Store, o.ProductId, count(*) AS DaysTracked, count(run) AS StockoutDays, count(DISTINCT run) AS Stockouts,
       coalesce(any_value(l.n), 0) AS LongestStockout, min(CASE WHEN s <= 0 THEN day END) AS FirstStockout,
       max(CASE WHEN day = DATE '2024-12-31' THEN s END) AS ClosingStock
FROM o LEFT JOIN longest l USING (Store, ProductId) GROUP BY o.Store, o.ProductId"""

REPLENISHMENT_PLAN_SQL = r"""
WITH d AS (SELECT Store, ProductId, SalesDate, sum(SalesQuantity) AS q FROM store_sales WHERE year(SalesDate) = 2024 GROUP BY ALL),
p AS (SELECT Store, ProductId, sum(q) AS s, sum(q * q) AS qq FROM d GROUP BY ALL),
e AS (SELECT Store, ProductId, sum(onHand) AS stock FROM end_inventory GROUP BY ALL),
l AS (SELECT ProductId, avg(ReceivingDate - PODate) AS LeadDays FROM purchases WHERE ReceivingDate >= PODate GROUP BY ProductId),
r AS (
  SELECT Store, ProductId, coalesce(s / 366.0::DOUBLE, 0) AS DailyDemand,
         coalesce(sqrt((366 * qq - s * s)::DOUBLE) / 366, 0) AS DemandStdDev, LeadDays, CAST(coalesce(stock, 0) AS BIGINT) AS StockOnHand
  FROM p FULL JOIN e USING (Store, ProductId) LEFT JOIN l USING (ProductId)),
x AS (SELECT *, DailyDemand * LeadDays + 1.65::DOUBLE * DemandStdDev * sqrt(LeadDays) AS ReorderPoint FROM r)
SELECT Store, ProductId, DailyDemand, DemandStdDev, LeadDays, ReorderPoint, StockOnHand,
       CASE WHEN ReorderPoint IS NOT NULL THEN CAST(greatest(ceil(ReorderPoint - StockOnHand), 0) AS BIGINT) END AS OrderUnits
FROM x"""

PRICE_ELASTICITY_SQL = r"""
WITH w AS (
  SELECT ProductId, (SalesDate - DATE '2024-01-01') // 7 AS week, sum(SalesQuantity) AS u,
         sum(SalesQuantity * CAST(round(SalesPrice * 100) AS BIGINT)) AS c
  FROM store_sales WHERE SalesDate BETWEEN DATE '2024-01-01' AND DATE '2024-12-29' AND SalesPrice > 0 GROUP BY ALL),
p AS (SELECT ProductId, u, (2 * c + u) // (2 * u) AS cents FROM w WHERE u > 0 AND c > 0),
f AS (
  SELECT ProductId, count(*) AS Weeks, count(DISTINCT cents) AS PriceLevels, min(u) = max(u) AS steady,
         covar_pop(ln(u), ln(cents / 100)) AS cov, var_pop(ln(cents / 100)) AS vp, var_pop(ln(u)) AS vu
  FROM p WHERE cents > 0 GROUP BY ProductId)
SELECT ProductId, Weeks, PriceLevels, CASE WHEN PriceLevels = 1 THEN NULL WHEN steady THEN 0 ELSE cov / vp END AS Elasticity,
       CASE WHEN PriceLevels > 1 AND NOT steady THEN cov * cov / (vp * vu) END AS RSquared
FROM f"""

# Each layer of stock is taken on its own, without putting lines of one day and cost together.
FIFO_INVENTORY_COST_SQL = r"""
WITH months AS (SELECT CAST(DATE '2024-01-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS m FROM range(12) t(i)),
skus AS (SELECT ProductId, coalesce(max(PurchasePrice), 0) AS cost FROM purchase_prices GROUP BY ProductId),
raw AS (
  SELECT b.ProductId, DATE '2023-01-01' AS d, k.cost, sum(coalesce(b.onHand, 0)) AS u, 0 AS n
  FROM begin_inventory b JOIN skus k USING (ProductId) GROUP BY b.ProductId, k.cost
  UNION ALL
  SELECT ProductId, ReceivingDate, coalesce(PurchasePrice, 0), Quantity, row_number() OVER ()
  FROM purchases WHERE ReceivingDate BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
layers AS (
  SELECT *, coalesce(sum(u) OVER (PARTITION BY ProductId ORDER BY d, cost, n ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b
  FROM raw WHERE u > 0),
sold AS (
  SELECT k.ProductId, m.m,
         coalesce(sum(s.SalesQuantity) FILTER (WHERE s.SalesDate < m.m + INTERVAL 1 MONTH), 0) AS s,
         coalesce(sum(s.SalesQuantity) FILTER (WHERE s.SalesDate < m.m), 0) AS p
  FROM skus k CROSS JOIN months m LEFT JOIN store_sales s
    ON s.ProductId = k.ProductId AND s.SalesDate >= DATE '2024-01-01' AND s.SalesDate < DATE '2025-01-01'
  GROUP BY ALL)
SELECT o.ProductId, o.m AS month_startdate, CAST(o.s - o.p AS BIGINT) AS UnitsSold,
       CAST(coalesce(sum((least(greatest(o.s - b, 0), u) - least(greatest(o.p - b, 0), u)) * l.cost), 0) AS DECIMAL(20,2)) AS CostOfGoods,
       CAST(greatest(o.s - coalesce(sum(u), 0), 0) AS BIGINT) AS UncostedUnits,
       CAST(coalesce(sum(l.cost * u) FILTER (WHERE l.d < o.m + INTERVAL 1 MONTH), 0)
            - coalesce(sum(least(greatest(o.s - b, 0), u) * l.cost), 0) AS DECIMAL(20,2)) AS StockValue
FROM sold o LEFT JOIN layers l ON l.ProductId = o.ProductId GROUP BY o.ProductId, o.m, o.s, o.p"""

SALES_CUBE_SQL = r"""
WITH lines AS (
  SELECT VendorNo, CASE WHEN Volume <= 0 OR Volume IS NULL THEN 'Unknown' WHEN Volume <= 375 THEN 'Small' WHEN Volume <= 750 THEN 'Standard'
                        WHEN Volume <= 2000 THEN 'Large' ELSE 'Bulk' END AS SizeClass,
         CAST(date_trunc('month', SalesDate) AS DATE) AS month_startdate, SalesQuantity, SalesDollars, ProductId, Store
  FROM store_sales WHERE SalesPrice > 0)
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(VendorNo) = 0 THEN 'vendor' END, CASE WHEN grouping(SizeClass) = 0 THEN 'size' END,
                                 CASE WHEN grouping(month_startdate) = 0 THEN 'month' END), ''), 'total') AS GroupedBy,
       VendorNo, SizeClass, month_startdate, CAST(sum(SalesQuantity) AS BIGINT) AS UnitsSold,
       CAST(coalesce(sum(SalesDollars), 0) AS DECIMAL(20,2)) AS Revenue,
       count(DISTINCT ProductId) AS SkuCount, count(DISTINCT Store) AS StoreCount
FROM lines GROUP BY CUBE (VendorNo, SizeClass, month_startdate)"""

# Line by line, in the order of the outcomes.
SUMMARY_COVERAGE_SQL = r"""
WITH lines AS (
  SELECT 'purchases' AS t, ProductId, PurchasePrice AS price, Quantity AS u, coalesce(Dollars, 0) AS d FROM purchases
  UNION ALL SELECT 'store_sales', ProductId, SalesPrice, SalesQuantity, coalesce(SalesDollars, 0) FROM store_sales),
told AS (
  SELECT l.*, 1 AS line, m.n,
         CASE WHEN price IS NULL OR price <= 0 THEN 'unpriced'
              WHEN n IS NULL THEN 'unknown'
              WHEN t = 'purchases' AND ProductId NOT IN (SELECT ProductId FROM store_sales WHERE SalesPrice > 0)
                OR t = 'store_sales' AND ProductId NOT IN (SELECT ProductId FROM purchases WHERE PurchasePrice > 0) THEN 'one-sided'
              WHEN n > 1 THEN 'repeated' ELSE 'counted' END AS o
  FROM lines l LEFT JOIN (SELECT ProductId, count(*) AS n FROM purchase_prices GROUP BY ProductId) m USING (ProductId)),
names AS (SELECT t, o FROM (VALUES ('purchases'), ('store_sales')) a(t),
          (VALUES ('unpriced'), ('unknown'), ('one-sided'), ('repeated'), ('counted')) b(o))
SELECT t AS table_name, o AS Outcome, count(line) AS LineCount,
       CAST(coalesce(sum(u), 0) AS BIGINT) AS Units, CAST(coalesce(sum(d), 0) AS DECIMAL(20,2)) AS Dollars,
       CAST(coalesce(sum(d * n) FILTER (WHERE o IN ('counted', 'repeated')), 0) AS DECIMAL(20,2)) AS SummaryDollars
FROM names LEFT JOIN told USING (t, o) GROUP BY t, o"""

# Every single unit is given a number and meets the needed unit of the same number.
STOCK_TRANSFER_PLAN_SQL = f"""
WITH plan AS ({REPLENISHMENT_PLAN_SQL}),
usable AS (SELECT *, CAST(floor(StockOnHand - greatest(ReorderPoint, 0)) AS BIGINT) AS surplus FROM plan WHERE ReorderPoint IS NOT NULL),
spare AS (
  SELECT ProductId, Store, row_number() OVER (PARTITION BY ProductId ORDER BY surplus DESC, Store) AS k
  FROM (SELECT *, unnest(range(surplus)) FROM usable WHERE surplus > 0)),
lacking AS (
  SELECT ProductId, Store, row_number() OVER (PARTITION BY ProductId ORDER BY OrderUnits DESC, Store) AS k
  FROM (SELECT *, unnest(range(OrderUnits)) FROM usable WHERE OrderUnits > 0))
SELECT s.ProductId, s.Store AS FromStore, n.Store AS ToStore, count(*) AS Units
FROM spare s JOIN lacking n ON n.ProductId = s.ProductId AND n.k = s.k GROUP BY ALL"""

# The text columns of all raw tables, one after the other.
TEXT_VALUE_COUNTS_SQL = "WITH texts AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, regexp_replace({f.name}, '^\\s+|\\s+$', '', 'g') AS Value FROM {table}"
    for table in RAW_TABLES for f in raw_schema(table).fields if f.dataType.simpleString() == "string") + r""")
SELECT table_name, column_name, Value, count(*) AS RowCount,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS SharePct,
       rank() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC) AS ValueRank
FROM texts WHERE Value IS NOT NULL GROUP BY table_name, column_name, Value"""

# The summary of both kinds of lines together, for SKUs with a delivered line.
DELIVERY_SUMMARY_MERGE_SQL = f"""
WITH base_purchases AS (SELECT ProductId, PurchasePrice, Quantity, Dollars FROM main.purchases),
base_sales AS (SELECT ProductId, SalesPrice, SalesQuantity, SalesDollars FROM main.store_sales),
new_purchases AS (SELECT ProductId, PurchasePrice, Quantity, Dollars FROM ({LANDING_PURCHASES_PARSE_SQL})),
new_sales AS (SELECT ProductId, SalesPrice, SalesQuantity, SalesDollars FROM ({LANDING_SALES_PARSE_SQL})),
purchases AS (SELECT * FROM base_purchases UNION ALL SELECT * FROM new_purchases),
store_sales AS (SELECT * FROM base_sales UNION ALL SELECT * FROM new_sales),
{_SUMMARY_CTE}
SELECT s.ProductId, CASE WHEN s.ProductId IN (SELECT ProductId FROM base_purchases WHERE PurchasePrice > 0)
                          AND s.ProductId IN (SELECT ProductId FROM base_sales WHERE SalesPrice > 0) THEN 'changed' ELSE 'new' END AS Change,
       s.* EXCLUDE (ProductId)
FROM product_summary s
WHERE s.ProductId IN (SELECT ProductId FROM new_purchases WHERE PurchasePrice > 0 UNION ALL SELECT ProductId FROM new_sales WHERE SalesPrice > 0)"""

LIVE_STORE_STOCK_SQL = r"""
WITH i AS (SELECT Store, ProductId, sum(Quantity) AS q, max(ReceivingDate) AS d FROM purchases WHERE ReceivingDate >= DATE '2024-01-01' GROUP BY ALL),
o AS (SELECT Store, ProductId, sum(SalesQuantity) AS q, max(SalesDate) AS d FROM store_sales WHERE SalesDate >= DATE '2024-01-01' GROUP BY ALL),
b AS (SELECT Store, ProductId, sum(onHand) AS q FROM begin_inventory GROUP BY ALL)
SELECT Store, ProductId, CAST(coalesce(i.q, 0) AS BIGINT) AS UnitsReceived, CAST(coalesce(o.q, 0) AS BIGINT) AS UnitsSold,
       CAST(coalesce(b.q, 0) + coalesce(i.q, 0) - coalesce(o.q, 0) AS BIGINT) AS OnHand, i.d AS LastReceived, o.d AS LastSold
FROM b FULL JOIN i USING (Store, ProductId) FULL JOIN o USING (Store, ProductId)"""

# Every name against every other one.
PRODUCT_NAME_MATCHES_SQL = r"""
WITH names AS (
  SELECT regexp_replace(trim(regexp_replace(lower(Description), '\s+', ' ', 'g')), '\s+', ' ', 'g') AS n, count(DISTINCT ProductId) AS skus
  FROM purchase_prices WHERE regexp_replace(Description, '\s', '', 'g') <> '' GROUP BY 1),
pieces AS (
  SELECT *, CASE WHEN length(n) <= 3 THEN [n] ELSE list_distinct(list_transform(range(1, length(n) - 1), lambda i: substring(n, i, 3))) END AS p FROM names),
pairs AS (SELECT a.n AS NameA, b.n AS NameB, len(list_intersect(a.p, b.p)) AS shared, len(a.p) + len(b.p) - shared AS either, a.skus AS SkusA, b.skus AS SkusB
          FROM pieces a JOIN pieces b ON a.n < b.n)
SELECT NameA, NameB, shared / either AS Similarity, SkusA, SkusB FROM pairs WHERE shared * 10 >= either * 7"""

STORE_ASSORTMENT_GAPS_SQL = r"""
WITH r AS (
  SELECT Store, ProductId, CAST(sum(SalesDollars) AS DOUBLE) AS r FROM store_sales WHERE SalesPrice > 0 GROUP BY ALL HAVING sum(SalesDollars) > 0),
t AS (SELECT Store, sum(r) AS t FROM r GROUP BY Store),
m AS (SELECT Store, ProductId, r / t AS m FROM r JOIN t USING (Store)),
norm AS (SELECT Store, sqrt(sum(m * m)) AS n FROM m GROUP BY Store),
alike AS (
  SELECT a.Store AS s, b.Store AS o, sum(a.m * b.m) / any_value(x.n) / any_value(y.n) AS w
  FROM m a JOIN m b ON a.ProductId = b.ProductId AND a.Store <> b.Store JOIN norm x ON x.Store = a.Store JOIN norm y ON y.Store = b.Store GROUP BY ALL),
expected AS (
  SELECT s AS Store, ProductId, any_value(t.t) * sum(w * m) / any_value(v.v) AS e
  FROM alike JOIN m ON m.Store = o JOIN t ON t.Store = s JOIN (SELECT s AS k, sum(w) AS v FROM alike GROUP BY s) v ON v.k = s GROUP BY s, ProductId),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY Store ORDER BY e DESC, ProductId) AS k FROM expected e
  WHERE e > 0 AND NOT EXISTS (FROM r WHERE r.Store = e.Store AND r.ProductId = e.ProductId)
    AND NOT EXISTS (FROM end_inventory i WHERE i.Store = e.Store AND i.ProductId = e.ProductId))
SELECT Store, CAST(k AS INTEGER) AS GapRank, ProductId, e AS ExpectedRevenue FROM ranked WHERE k <= 10"""

REFERENCE_SQL = {
    "product_summary_refresh": PRODUCT_SUMMARY_SQL,
    "monthly_inventory_ledger": MONTHLY_LEDGER_SQL,
    "vendor_summary": VENDOR_SUMMARY_SQL,
    "top_bottom_vendors": TOP_BOTTOM_VENDORS_SQL,
    "pack_summary": PACK_SUMMARY_SQL,
    "order_totals": ORDER_TOTALS_SQL,
    "monthly_inventory_trend": MONTHLY_INVENTORY_TREND_SQL,
    "unsold_streak": UNSOLD_STREAK_SQL,
    "product_gmroi": PRODUCT_GMROI_SQL,
    "sku_sell_through": SKU_SELL_THROUGH_SQL,
    "portfolio_kpis": PORTFOLIO_KPIS_SQL,
    "description_sku_frequency": DESCRIPTION_SKU_FREQUENCY_SQL,
    "streaming_sales_totals": STREAMING_SALES_TOTALS_SQL,
    "streaming_monthly_movements": STREAMING_MONTHLY_MOVEMENTS_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "monthly_inventory_valuation": MONTHLY_INVENTORY_VALUATION_SQL,
    "inventory_kpis": INVENTORY_KPIS_SQL,
    "name_volume_rank": NAME_VOLUME_RANK_SQL,
    "inventory_lorenz_curve": INVENTORY_LORENZ_CURVE_SQL,
    "inventory_gini": INVENTORY_GINI_SQL,
    "pack_price_bands": PACK_PRICE_BANDS_SQL,
    "vendor_priority": VENDOR_PRIORITY_SQL,
    "procurement_allocation": PROCUREMENT_ALLOCATION_SQL,
    "price_band_benchmarks": PRICE_BAND_BENCHMARKS_SQL,
    "sku_benchmark_gaps": SKU_BENCHMARK_GAPS_SQL,
    "vendor_weighted_gaps": VENDOR_WEIGHTED_GAPS_SQL,
    "negotiation_actions": NEGOTIATION_ACTIONS_SQL,
    "order_size_unit_cost": ORDER_SIZE_UNIT_COST_SQL,
    "dead_stock_skus": DEAD_STOCK_SKUS_SQL,
    "gmroi_capital_allocation": GMROI_CAPITAL_ALLOCATION_SQL,
    "product_velocity": PRODUCT_VELOCITY_SQL,
    "velocity_class_shares": VELOCITY_CLASS_SHARES_SQL,
    "sku_health_scorecard": SKU_HEALTH_SCORECARD_SQL,
    "inventory_top_share": INVENTORY_TOP_SHARE_SQL,
    "inventory_volatility": INVENTORY_VOLATILITY_SQL,
    "vendor_sales_concentration": VENDOR_SALES_CONCENTRATION_SQL,
    "vendor_profit_pareto": VENDOR_PROFIT_PARETO_SQL,
    "procurement_dependency": PROCUREMENT_DEPENDENCY_SQL,
    "vendor_expansion_targets": VENDOR_EXPANSION_TARGETS_SQL,
    "vendor_sales_cohorts": VENDOR_SALES_COHORTS_SQL,
    "vendor_segment_shares": VENDOR_SEGMENT_SHARES_SQL,
    "top_products": TOP_PRODUCTS_SQL,
    "pack_size_performance": PACK_SIZE_PERFORMANCE_SQL,
    "volume_bucket_shares": VOLUME_BUCKET_SHARES_SQL,
    "pack_unit_prices": PACK_UNIT_PRICES_SQL,
    "pricing_actions": PRICING_ACTIONS_SQL,
    "pricing_action_summary": PRICING_ACTION_SUMMARY_SQL,
    "regular_price_packs": REGULAR_PRICE_PACKS_SQL,
    "negotiation_summary": NEGOTIATION_SUMMARY_SQL,
    "price_by_size_class": PRICE_BY_SIZE_CLASS_SQL,
    "premium_product": PREMIUM_PRODUCT_SQL,
    "vendor_assortment_share": VENDOR_ASSORTMENT_SHARE_SQL,
    "monthly_trend_long": MONTHLY_TREND_LONG_SQL,
    "allocation_class_shares": ALLOCATION_CLASS_SHARES_SQL,
    "top_allocation": TOP_ALLOCATION_SQL,
    "price_band_performance": PRICE_BAND_PERFORMANCE_SQL,
    "markup_by_pack_size": MARKUP_BY_PACK_SIZE_SQL,
    "derived_tables_refresh": DERIVED_TABLES_REFRESH_SQL,
    "measure_summary_stats": MEASURE_SUMMARY_STATS_SQL,
    "correlation_pairs": CORRELATION_PAIRS_SQL,
    "product_scaling_targets": PRODUCT_SCALING_TARGETS_SQL,
    "vendor_scorecard": VENDOR_SCORECARD_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "measure_histograms": MEASURE_HISTOGRAMS_SQL,
    "box_plot_stats": BOX_PLOT_STATS_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "landing_sales_parse": LANDING_SALES_PARSE_SQL,
    "landing_purchases_parse": LANDING_PURCHASES_PARSE_SQL,
    "kpi_report_labels": KPI_REPORT_LABELS_SQL,
    "landing_csv_load": LANDING_CSV_LOAD_SQL,
    "kernel_density": KERNEL_DENSITY_SQL,
    "landed_cost_margin": LANDED_COST_MARGIN_SQL,
    "store_performance": STORE_PERFORMANCE_SQL,
    "store_stockouts": STORE_STOCKOUTS_SQL,
    "replenishment_plan": REPLENISHMENT_PLAN_SQL,
    "price_elasticity": PRICE_ELASTICITY_SQL,
    "fifo_inventory_cost": FIFO_INVENTORY_COST_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "summary_coverage": SUMMARY_COVERAGE_SQL,
    "stock_transfer_plan": STOCK_TRANSFER_PLAN_SQL,
    "text_value_counts": TEXT_VALUE_COUNTS_SQL,
    "delivery_summary_merge": DELIVERY_SUMMARY_MERGE_SQL,
    "live_store_stock": LIVE_STORE_STOCK_SQL,
    "product_name_matches": PRODUCT_NAME_MATCHES_SQL,
    "store_assortment_gaps": STORE_ASSORTMENT_GAPS_SQL,
}
