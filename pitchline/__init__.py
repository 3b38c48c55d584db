"""pitchline: a football-results and fantasy-football warehouse built as Spark jobs.

Landed HTML and JSON pages become typed staging tables; staging becomes a star schema of
seasons, match days, teams, coaches, players, matches and grades; players are linked across
two fantasy providers; reports and gap lists come out as DataFrames.

Sub-packages:

* ``functions`` - Column expressions for ids, labels, text cleaning and rounding.
* ``sources``   - table access, page parsing on executors, CSV export.
* ``operators`` - upserts, validation, audits, warehouse tables, gap lists, linkage, reports.
* ``plans``     - end-to-end jobs that chain operators (ingest, refresh, scheduled update).
* ``streaming`` - micro-batch ingestion of landed pages with restartable progress.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
