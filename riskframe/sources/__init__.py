"""Sources and sinks: upload lines, the record topic, the prediction store, messages, documents, models."""
