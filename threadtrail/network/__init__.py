"""Graph algorithms on the network of recommendations between communities."""
