"""Sources: stored tables, broker records (Kafka or Kafka-shaped files) and decoding."""
