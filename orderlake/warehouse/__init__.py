"""Star schema dimensions and facts, with full builds and incremental refreshes."""
