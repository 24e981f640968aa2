"""DataFrame operators: flatten, relational helpers, table mutations and change feeds."""
