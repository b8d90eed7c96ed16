"""The reports, by theme.

Each report is a function of :class:`~tillhouse.reports.totals.SalesTotals`, so that many can share
one pass over the facts. Beside it stands a function of a session and a warehouse folder, named
like the report's table, that runs it alone.
"""
