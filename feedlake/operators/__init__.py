"""DataFrame operators: decoding, reshaping, conformance, routing, archive, domain rules."""
