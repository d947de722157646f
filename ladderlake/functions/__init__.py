"""Column expressions for numbers, names, CSV text and JSON responses.

The larger helpers take a column name or SQL fragment and pass Spark a single SQL expression. Building the expression
tree node by node from Python would take longer than evaluating it on a small table.
"""
