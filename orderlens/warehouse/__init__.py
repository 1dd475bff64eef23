"""Build, store and filter the six tables of the star schema, and expose them as SQL views."""
