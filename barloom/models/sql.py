"""DuckDB reference queries that the tests use to verify the closed-form models."""

from barloom.operators.sql import MONTHLY_BARS, PRICED_BARS

SYMBOL_TREND_FIT = f"""
    SELECT symbol, count(*)::INTEGER AS month_count, exp(regr_slope(y, x)) AS monthly_growth,
        exp(regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 1)) AS next_close,
        if(count(DISTINCT y) > 1, regr_r2(y, x), NULL) AS r_squared
    FROM (
        SELECT symbol, 12 * year(month_start) + month(month_start) AS x, ln(close_price) AS y
        FROM {MONTHLY_BARS} WHERE close_price > 0)
    GROUP BY symbol HAVING count(*) >= 12"""

UNUSUAL_DAYS = f"""
    WITH days AS (
        SELECT symbol, trade_date,
            ln(last(ticks ORDER BY bar_time) / first(ticks ORDER BY bar_time)) AS a,
            ln(max(ticks) / min(ticks)) AS b,
            ln(sum(volume) / avg(sum(volume)) OVER (PARTITION BY symbol)) AS c
        FROM {PRICED_BARS} GROUP BY symbol, trade_date HAVING sum(volume) > 0),
    centred AS (
        SELECT symbol, trade_date,
            a - avg(a) OVER () AS x, b - avg(b) OVER () AS y, c - avg(c) OVER () AS z
        FROM days),
    moments AS (
        SELECT *, avg(x * x) OVER () AS xx, avg(y * y) OVER () AS yy, avg(z * z) OVER () AS zz,
            avg(x * y) OVER () AS xy, avg(x * z) OVER () AS xz, avg(y * z) OVER () AS yz,
            xx * yy * zz + 2 * xy * xz * yz - xx * yz * yz - yy * xz * xz - zz * xy * xy AS det
        FROM centred),
    scored AS (
        SELECT symbol, trade_date, (
            x * x * (yy * zz - yz * yz) + y * y * (xx * zz - xz * xz) + z * z * (xx * yy - xy * xy)
            + 2 * x * y * (xz * yz - xy * zz) + 2 * x * z * (xy * yz - xz * yy)
            + 2 * y * z * (xy * xz - xx * yz)) / det AS score
        FROM moments WHERE det > 1e-12 * xx * yy * zz)
    SELECT symbol, trade_date,
        (row_number() OVER (ORDER BY score DESC, symbol, trade_date))::INTEGER AS place, score
    FROM scored QUALIFY place <= 100"""
