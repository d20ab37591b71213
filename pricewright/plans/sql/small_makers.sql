-- Makers that share the category "Other".
SELECT unnest(['Razer', 'Mediacom', 'Microsoft', 'Xiaomi', 'Vero', 'Chuwi', 'Google', 'Fujitsu',
               'LG', 'Huawei']) AS maker
