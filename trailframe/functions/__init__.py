"""Column builders: trail rules, contour levels, geometry and map projection."""
