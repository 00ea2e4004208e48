"""The staging tables, dimensions and facts of the warehouse, and the deal state derived from them."""
