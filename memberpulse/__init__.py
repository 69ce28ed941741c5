"""memberpulse: behavioural scoring and event-sequence detection on Spark.

Member events (batch tables or Structured Streaming sources) are scored under
rule-driven scoring models and scanned for ordered event sequences ("scenes").
Every job is expressed with the DataFrame API so Catalyst and Tungsten plan it;
Python runs on executors only for the stateful streaming operators.
"""

__version__ = "0.1.0"
