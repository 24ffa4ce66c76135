"""Multi-step jobs: the enrichment pipeline, report bundles and publishing."""
