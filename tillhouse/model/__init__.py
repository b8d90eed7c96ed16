"""The data model: the flat sale record and the 17 warehouse tables."""
