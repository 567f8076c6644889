"""Readers and writers for text feeds, warehouse tables, versioned stores, exports and the offer database."""
