"""DuckDB reference queries for the load jobs."""

from partwise.jobs.shared_sql import LATEST_REVISIONS, SALE_COLUMNS, SALE_DAY

LOAD_APPEND = f"""
    SELECT {SALE_COLUMNS} FROM sales_data
    UNION ALL
    SELECT {SALE_COLUMNS} FROM sales_revisions WHERE year = 2024 AND month IN (1, 4)
"""

LOAD_OVERWRITE = f"""
    SELECT {SALE_COLUMNS} FROM sales_data WHERE NOT (year = 2024 AND month = 1)
    UNION ALL
    SELECT {SALE_COLUMNS} FROM sales_revisions WHERE year = 2024 AND month = 1
"""

LOAD_DYNAMIC = f"""
    SELECT id, product, amount, sale_date,
           year({SALE_DAY})::INT AS year, month({SALE_DAY})::INT AS month
    FROM sales_data
"""

_BACKFILLED = f"""(
    SELECT {SALE_COLUMNS}, false AS refreshed
    FROM sales_data ANTI JOIN sales_revisions USING (year, month)
    UNION ALL
    SELECT {SALE_COLUMNS}, true FROM sales_revisions
)"""

LOAD_DYNAMIC_OVERWRITE = f"SELECT {SALE_COLUMNS} FROM {_BACKFILLED}"

SALES_UPSERT = f"""
    SELECT {SALE_COLUMNS} FROM sales_data ANTI JOIN sales_revisions USING (id)
    UNION ALL
    SELECT {SALE_COLUMNS} FROM {LATEST_REVISIONS}
"""

SALES_REVISION_DIFF = f"""
    SELECT year, month, id, product, amount, sale_date,
           count(*) FILTER (side = 'old') AS old_count, count(*) FILTER (side = 'new') AS new_count
    FROM (
        SELECT {SALE_COLUMNS}, 'old' AS side
        FROM sales_data SEMI JOIN sales_revisions USING (year, month)
        UNION ALL
        SELECT {SALE_COLUMNS}, 'new' FROM sales_revisions
    )
    GROUP BY ALL
    HAVING old_count <> new_count
"""

SUMMARY_REFRESH = f"""
    SELECT year, month, product, count(*) AS sales_count, sum(amount) AS total_amount,
           avg(amount) AS avg_amount, refreshed
    FROM {_BACKFILLED}
    GROUP BY ALL
"""
