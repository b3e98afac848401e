"""Table transforms.  Each takes and returns DataFrames and works unchanged on
streaming DataFrames unless its docstring says otherwise."""
