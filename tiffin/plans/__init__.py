"""Jobs for feed cleaning and for warehouse loading, auditing and maintenance."""
