"""tagwright: sort free-text survey responses into coded labels with Spark.

The package reads coded survey workbooks (stored as one row per cell), cleans
the response text, merges surveys that use different label sets, makes
repeatable train/test splits, builds TF-IDF features, trains multi-label
classifiers and labels new answers, all as DataFrame jobs.

Layout:
  sources    - typed table readers and the workbook cell scanner
  functions  - column expressions for cleaning text and extracting terms
  operators  - DataFrame-to-DataFrame steps: response tables, splits,
               features, classifiers, metrics, sketches
  plans      - complete jobs that read a folder of tables and return results
  streaming  - Structured Streaming jobs over arriving answers
"""

__version__ = "0.1.0"
