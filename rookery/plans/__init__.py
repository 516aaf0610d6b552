"""Federation jobs as functions from DataFrames to DataFrames."""
