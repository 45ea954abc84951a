"""tabulo: turn folders of messy CSV deliveries into clean, joined, analysis-ready Spark tables.

Two families of jobs live here:

* Road-safety ETL: accident files and road-condition survey files arrive as CSV deliveries
  whose headers drift in order, case, accents and encoding. The jobs read the current,
  readable deliveries by header name, clean them (null tokens, blank and repeated rows),
  parse day-first dates and decimal-comma coordinates, and left-join every accident to the
  road survey taken at its rounded location on its day.
* Customer analytics: a bank-customer export is typed, standardised and validated, then
  segmented (age bands, income terciles, K-Means) and scored (NPS, satisfaction drivers,
  digital engagement, churn).

Every job is a lazy DataFrame plan built from Spark's built-in functions; see the README.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
