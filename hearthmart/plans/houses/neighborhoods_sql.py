"""Independent neighborhood regressions in DuckDB SQL, solved by inverting each precision matrix."""

NEIGHBORHOOD_REGRESSIONS_SQL = """
    WITH sums AS (
        SELECT neighborhood, count(*) AS n, sum(x) AS sx, sum(x * x) AS sxx, sum(y) AS sy,
               sum(x * y) AS sxy,
               if(count(*) > 2 AND min(x) < max(x),
                  (regr_syy(y, x) - pow(regr_sxy(y, x), 2) / regr_sxx(y, x)) / (count(*) - 2),
                  NULL) AS spread
        FROM (SELECT neighborhood, overall_qual::DOUBLE AS x, ln(sale_price) AS y FROM house_train)
        WHERE neighborhood IS NOT NULL AND x IS NOT NULL GROUP BY neighborhood
    ),
    precisions AS (
        SELECT *, if(spread >= 1e-9, spread, NULL) AS noise,
               n / noise + 1 AS aa, sx / noise AS ab, sxx / noise + 1 AS bb,
               aa * bb - ab * ab AS det
        FROM sums
    )
    SELECT neighborhood, n AS houses,
           (bb * sy - ab * sxy) / noise / det AS intercept,
           (aa * sxy - ab * sy) / noise / det AS slope,
           sqrt(bb / det) AS intercept_sd, sqrt(aa / det) AS slope_sd, sqrt(noise) AS noise_sd
    FROM precisions
"""
