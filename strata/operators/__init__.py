"""Generic DataFrame operators: conformance, quality, star modelling, metrics,
snapshots, documents, questions, conversations and SQL over the star."""
