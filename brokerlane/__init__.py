"""brokerlane: lead-to-broker matching analytics on Spark DataFrames.

The package repairs and audits the lead, broker and assignment tables of an
insurance lead marketplace, derives model features, ranks and values candidate
brokers, trains and scores a two-tower conversion model across executors, and
analyses A/B exposure, conversion and latency logs in batch and as streams.

Modules:
    sources    declared schemas, table readers and writers
    functions  column expressions shared by several operators
    operators  DataFrame -> DataFrame operators grouped by subject
    plans      composed jobs that read a table folder and return a DataFrame
    streaming  Structured Streaming forms of the service logs
"""

__version__ = "0.1.0"
