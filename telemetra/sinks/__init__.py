"""Writers for route folders, Kafka, SQL databases, the console and per-batch callbacks."""
