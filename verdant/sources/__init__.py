"""Readers and writers: request payloads, labelled CSV, stored splits,
profiles, model bundles and JSON-lines predictions."""
