SELECT line FROM frontend_logs
