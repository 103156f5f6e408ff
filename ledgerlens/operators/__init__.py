"""DataFrame operators: aggregation, windows, joins, reshaping, binning, selection, evaluation."""
