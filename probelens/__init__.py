"""probelens: Wi-Fi probe-request analytics on Spark.

Sources turn packet-capture files and probe-topic records into one typed
probes table; operators answer questions over it (counts, vendors, networks,
timelines) in batch and with Structured Streaming; sinks deliver results to
the console, Kafka or an HTTP telemetry endpoint.
"""

__version__ = "0.1.0"
