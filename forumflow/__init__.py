"""forumflow: Spark jobs over a Q&A community's activity dump.

The package turns the raw export (posts, users, comments, votes, badges,
post links, post history and tags) into typed bronze tables, conformed
silver tables and gold metrics such as monthly signup-cohort activation and
question engagement velocity, plus reports, data-quality checks and
streaming variants of the same logic.

Layout:

* ``sources``   reading raw tables, lookups, table writes and ingest jobs
* ``functions`` column expressions shared by every job
* ``operators`` reusable DataFrame -> DataFrame building blocks
* ``plans``     the batch jobs, one function per output table or report
* ``streaming`` Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
