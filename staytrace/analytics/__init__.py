"""Reports on demand, conversion, inventory, codes and traffic."""
