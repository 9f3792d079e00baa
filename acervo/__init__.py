"""acervo: Spark jobs that build and audit a corpus of published council acts.

The corpus is assembled from landed inputs: fetched listing pages, metadata
snapshots, downloader responses, document payloads and the per-page output of
text extraction methods.  Every job is a DataFrame plan; Python runs only
inside Arrow-batched tasks where Spark has no built-in (HTML item parsing and
Unicode NFKD normalization).

Subpackages
-----------
sources    typed readers for the landed tables, CSV export, run-folder catalog
functions  column expressions (names, links, text cleaning) and the HTML item parser
operators  the data work: listing ingest, metadata, acquisition, triage,
           extraction cascade, corpus join, reports and text analytics
streaming  incremental versions of the ingest, ledger, extraction and corpus jobs
plans      one callable per job, taking (spark, tables_dir), and the staged run
"""

__version__ = "0.1.0"
