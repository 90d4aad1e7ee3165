"""Jobs that manage a store: loads, refreshes, end-to-end runs, backfills and maintenance."""
