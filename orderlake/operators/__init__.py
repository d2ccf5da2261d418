"""DataFrame transforms: projections, aggregates, ranking, record-level reports, sketches."""
