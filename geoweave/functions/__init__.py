"""Column-expression building blocks: units, projections, hexagons, geometry."""
