"""DuckDB reference queries defining the expected output of models with an exact solution."""

from tallyloft.analytics.expected import SUPERSEDED_FORECAST_CTES

FORECAST_CORRECTIONS = f"""
WITH {SUPERSEDED_FORECAST_CTES}
SELECT days_ahead, count(*) AS examples,
       CASE WHEN min(day_temp) < max(day_temp)
            THEN covar_pop(final_temp, day_temp) / var_pop(day_temp) END AS slope,
       avg(final_temp) - slope * avg(day_temp) AS intercept
FROM superseded GROUP BY days_ahead
"""
