"""DataFrame-to-DataFrame operators: cleaning, deduplication, marts, audits."""
