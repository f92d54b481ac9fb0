"""DataFrame-to-DataFrame analyses. Every function is lazy and returns a DataFrame."""
