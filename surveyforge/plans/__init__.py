"""Job plans: each module turns input DataFrames into warehouse tables and reports."""
