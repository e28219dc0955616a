"""DataFrame transformations.

``keys`` always lists the columns that identify a series, so the same call works for any number of
tickers.
"""
