"""DuckDB reference SQL for the `monitoring` queries."""

from estatelake.plans.inputs_sql import MONTH, WHITE_SPACE, with_title_features

URLS_PER_SECOND = """
    SELECT to_timestamp(floor(datetime)) AS parsed_at, count(DISTINCT url) AS urls
    FROM listing_history GROUP BY parsed_at ORDER BY parsed_at
"""

HISTORY_QUALITY = f"""
    SELECT month_start, rule, count(*) AS checked, count(*) FILTER (broken) AS failed
    FROM (
        SELECT {MONTH} AS month_start,
            regexp_full_match(coalesce(text, ''), '[{WHITE_SPACE}]*') AS no_text,
            coalesce(house, '') = '' AS no_house,
            coalesce(len(img_list), 0) = 0 AS no_photos,
            metro NOT LIKE 'м. %' AS shifted_address,
            m2 IS NULL OR m2 = 0 AS no_area,
            "floor" > max_floor AS bad_floor,
            price <= 1 AS bad_price,
            row_id > min(row_id) OVER (PARTITION BY url, price) AS repeated_version
        FROM {with_title_features("listing_history")}
    ) UNPIVOT INCLUDE NULLS (broken FOR rule IN (
        no_text, no_house, no_photos, shifted_address, no_area, bad_floor, bad_price,
        repeated_version
    ))
    GROUP BY month_start, rule
"""

FEATURE_DRIFT = f"""
    WITH observed AS (
        SELECT *, min(month_start) OVER (PARTITION BY feature) AS first_month
        FROM (
            SELECT {MONTH} AS month_start, price, m2, price / nullif(m2, 0) AS rubm2
            FROM {with_title_features("listing_history")}
        ) UNPIVOT (value FOR feature IN (price, m2, rubm2))
    ), deciles AS (
        SELECT feature, list_transform(
            range(1, 10), lambda k: sorted[ceil(k * len(sorted) / 10)::BIGINT]
        ) AS edges
        FROM (
            SELECT feature, list(value ORDER BY value) AS sorted FROM observed
            WHERE month_start = first_month GROUP BY feature
        )
    ), months AS (
        SELECT feature, month_start, first_month, count(*) AS n_values,
            histogram(len(list_filter(edges, lambda edge: edge < value))) AS counts
        FROM observed JOIN deciles USING (feature) GROUP BY ALL
    ), shares AS (
        SELECT *, (coalesce(counts[bin], 0)::DOUBLE + 0.5) / (n_values + 5) AS share
        FROM (SELECT *, unnest(range(10)) AS bin FROM months)
    )
    SELECT feature, later.month_start, later.n_values,
        sum((later.share - base.share) * ln(later.share / base.share)) AS psi
    FROM shares AS later JOIN shares AS base USING (feature, bin, first_month)
    WHERE base.month_start = first_month AND later.month_start > first_month
    GROUP BY ALL
"""
