"""The five exports and the batch jobs that write, load and maintain them."""
