-- The sectors that the quote service is known to use.
SELECT unnest(['TECHNOLOGY', 'COMMUNICATION SERVICES', 'CONSUMER CYCLICAL', 'CONSUMER DEFENSIVE',
               'FINANCIAL SERVICES', 'HEALTHCARE', 'ENERGY', 'INDUSTRIALS', 'UTILITIES',
               'REAL ESTATE', 'BASIC MATERIALS']) AS sector
