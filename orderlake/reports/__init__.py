"""Reports and dashboard datasets over the sales facts, whether those are stored or derived from Bronze."""
