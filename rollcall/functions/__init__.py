"""Column helpers: collation-aware text, exact decimals and date parsing."""
