"""Table operators: marts, documents, pricing, audits and analytics."""
