"""Transform source records into warehouse rows, and load and read the warehouse tables."""
