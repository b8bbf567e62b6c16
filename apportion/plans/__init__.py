"""Multi-step jobs that atomically update a store or write output."""
