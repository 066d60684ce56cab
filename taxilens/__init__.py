"""taxilens: taxi trip analytics as composable Spark DataFrame operators.

The package reads trip, ride and zone tables, cleans them under named
profiles, derives time, speed and price features, and builds ranked and
time-bucketed summaries, zone lookups, trip clusters and fare models.
Every operator is a plain function from DataFrame(s) to a lazy DataFrame,
so Catalyst plans the whole chain; jobs in ``taxilens.plans`` compose them
into runs that read, write and report.
"""

__version__ = "0.1.0"
