"""quarry: Spark jobs for question-and-answer site archives.

The package loads archive XML into typed tables, repairs dangling
references, checks keys, and runs reports over posts, users, votes,
comments, badges, revision history and post links.  Every job is a
function from DataFrames (or a table folder) to a DataFrame built from
Spark's own operators, so Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
