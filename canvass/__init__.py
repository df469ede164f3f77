"""canvass: Spark-native tabulation of wide questionnaire tables.

Questionnaire exports are wide tables of text answers where multi-select
questions hold several labels joined by ``;`` and a missing answer is either
SQL NULL or the literal text ``NA``.  The package loads such exports, cleans
and de-duplicates them, and builds the usual survey reports (rates,
distributions, cross-tabulations, top choices, exact medians, co-occurrence)
as lazy Spark DataFrame plans made only of built-in expressions.

Layout:

- ``canvass.sources``    table schemas, Parquet/CSV readers and writers, the
  upload-file parser.
- ``canvass.functions``  column expressions: missing-answer tests, token
  splitting, text-to-number coercion, exact half-up percentages.
- ``canvass.operators``  reusable DataFrame operators (label counts, top
  choices, side-by-side comparisons, exact medians, current rows, item sets).
- ``canvass.plans``      the ready-made reports and jobs built from them.
- ``canvass.streaming``  Structured Streaming versions of the live reports.
"""

__version__ = "0.1.0"
