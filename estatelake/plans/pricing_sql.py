"""DuckDB reference SQL for the model-independent parts of the `pricing` results."""

from estatelake.plans.inputs_sql import (
    ACCEPTED_CARDS,
    CURRENT_FLATS,
    MONTH,
    priced_flats,
)

_LATEST_NEW_CARDS = f"""(
    SELECT *, '' AS street, '' AS house FROM {ACCEPTED_CARDS}
    WHERE url NOT IN (SELECT url FROM listing_history)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY seen_at DESC, card_id DESC) = 1
)"""
_EARLIEST_ROWS = """(
    SELECT * FROM listing_history
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY datetime, row_id) = 1
)"""

NEW_FLATS = f"""
    SELECT url, card_id, price, m2 * (SELECT median(rubm2) FROM {CURRENT_FLATS}) AS baseline_price
    FROM {priced_flats(_LATEST_NEW_CARDS)}
"""

QUARTER_BASELINES = f"""
    WITH examples AS (
        SELECT *, date_trunc('quarter', {MONTH})::DATE AS quarter_start
        FROM {priced_flats(_EARLIEST_ROWS)}
    ), pasts AS (
        SELECT q.quarter_start, count(*) AS train_rows, median(rubm2) AS typical
        FROM (SELECT DISTINCT quarter_start FROM examples) AS q
        JOIN examples ON examples.quarter_start < q.quarter_start
        GROUP BY q.quarter_start
    )
    SELECT quarter_start, train_rows, count(*) AS test_rows,
        median(abs(m2 * typical - price) / price) AS baseline_error
    FROM examples JOIN pasts USING (quarter_start) GROUP BY quarter_start, train_rows
"""
