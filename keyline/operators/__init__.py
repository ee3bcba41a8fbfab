"""DataFrame operators: scan, bind, convert, validate, resolve by key, write."""
