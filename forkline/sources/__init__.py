"""Readers and writers: landed tables, manifests, snapshot documents, outbox."""
