"""DataFrame operators over keyed time series.

Conventions: ``keys`` are the series keys (``["meter_id"]`` by default; ``[]``
gives one series), ``ts`` orders rows inside a series and ``idx`` is the 0-based
row position after cleaning. Windows count rows, not time.
"""
