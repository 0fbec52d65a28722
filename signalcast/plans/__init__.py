"""Jobs over a folder of input tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They bind the operators to the raw tables (``signal_points``, ``price_points``,
``score_requests``, ``forecast_rows``, ``run_metrics`` and the shared order tables) and write
their artifacts under the session's shared folder (see ``signalcast.session.shared_dir``).
"""
