"""Monthly forecasting for many time series in parallel.

A history is a DataFrame with one row per series and month: `ds` is the first day of the month, `y`
is the observed value, and all other columns form the series key.
"""
