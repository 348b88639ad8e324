"""Data sources and sinks: tables, Kafka topics, report databases and stores."""
