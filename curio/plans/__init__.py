"""Composed jobs: consolidation, labelling and scheduling, documents, ingestion."""
